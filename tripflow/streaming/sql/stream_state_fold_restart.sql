SELECT pickup_borough, dropoff_borough, taxi_company, count(*) AS trips,
       coalesce(sum(fare_amount), 0)::DECIMAL(22, 2) AS sum_fare, count(fare_amount) AS n_fare,
       max(created_at) AS updated_at
FROM rides
WHERE trip_status = 'completed'
GROUP BY ALL
