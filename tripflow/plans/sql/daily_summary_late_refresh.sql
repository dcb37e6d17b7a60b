SELECT pickup_date, pickup_borough, dropoff_borough, count(*) AS total_trips,
       count(*) FILTER (created_at > '2026-03-02') AS refresh_trips,
       round(avg((fare_amount * 100)::DOUBLE)) / 100 AS avg_fare_amount,
       max(max(created_at)) OVER (PARTITION BY pickup_date) > '2026-03-02' AS day_rewritten
FROM (SELECT *, pickup_datetime::DATE AS pickup_date FROM rides)
WHERE trip_status = 'completed' AND pickup_date IS NOT NULL
GROUP BY pickup_date, pickup_borough, dropoff_borough
