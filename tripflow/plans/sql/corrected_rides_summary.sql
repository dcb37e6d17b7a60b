SELECT pickup_borough, dropoff_borough, count(*) AS total_trips,
       coalesce(sum(fare_amount), 0)::DECIMAL(22, 2) AS fare_total, count(fare_amount) AS n_fare
FROM (${ride_deduplication})
WHERE trip_status = 'completed'
GROUP BY ALL
