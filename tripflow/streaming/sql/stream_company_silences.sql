WITH arrivals AS (
    SELECT taxi_company, lag(created_at) OVER (PARTITION BY taxi_company ORDER BY created_at) AS silent_from,
           created_at AS silent_to, count(*) AS backlog_rows
    FROM rides
    WHERE taxi_company IN (SELECT allowed_value FROM code_lists WHERE field_name = 'taxi_company')
    GROUP BY taxi_company, created_at
)
SELECT taxi_company, silent_from, silent_to,
       (epoch_us(silent_to) - epoch_us(silent_from)) // 1000000 AS silent_seconds, backlog_rows
FROM arrivals
WHERE silent_to > silent_from + INTERVAL 30 MINUTE
