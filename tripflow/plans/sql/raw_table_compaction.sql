SELECT *, count(*) FILTER (trip_status = 'completed') OVER (PARTITION BY pickup_borough, dropoff_borough) AS pair_trips
FROM rides
