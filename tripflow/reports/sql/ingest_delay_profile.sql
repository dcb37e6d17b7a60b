WITH ranked AS (
    SELECT taxi_company, floor((epoch_us(created_at) - epoch_us(dropoff_datetime)) / 1000000)::BIGINT AS delay,
           row_number() OVER (PARTITION BY taxi_company ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY taxi_company) AS n
    FROM rides
    WHERE dropoff_datetime IS NOT NULL
)
SELECT taxi_company, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_rows,
       count(*) FILTER (delay > 600) AS late_rows,
       max(delay) FILTER (place = ceil(n * 50 / 100)) AS p50_seconds,
       max(delay) FILTER (place = ceil(n * 95 / 100)) AS p95_seconds,
       max(delay) FILTER (place = ceil(n * 99 / 100)) AS p99_seconds,
       max(delay) AS max_seconds
FROM ranked
GROUP BY taxi_company
