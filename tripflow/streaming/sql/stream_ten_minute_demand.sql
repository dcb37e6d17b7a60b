SELECT pickup_borough, time_bucket(INTERVAL 10 MINUTE, pickup_datetime) AS window_start, count(*) AS pickups,
       count(*) FILTER (trip_status = 'completed') AS completed_trips,
       coalesce(sum(fare_amount) FILTER (trip_status = 'completed'), 0)::DECIMAL(22, 2) AS fare_total,
       count(*) FILTER (created_at > pickup_datetime + INTERVAL 180 MINUTE) AS late_rows
FROM rides
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
