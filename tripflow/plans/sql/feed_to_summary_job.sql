SELECT pickup_borough, dropoff_borough, count(*) AS total_trips,
       round((sum(trip_distance::VARCHAR::DECIMAL(24, 9)) * 100)::DOUBLE / count(trip_distance)) / 100
           AS avg_trip_distance,
       round(avg(trip_duration_minutes * 100::DOUBLE)) / 100 AS avg_trip_duration_minutes,
       round(avg((fare_amount * 100)::DOUBLE)) / 100 AS avg_fare_amount
FROM (${ride_ingest})
WHERE trip_status = 'completed'
GROUP BY ALL
