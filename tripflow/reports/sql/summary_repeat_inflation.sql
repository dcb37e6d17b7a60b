WITH sides AS (
    SELECT pickup_borough, dropoff_borough, trip_status, fare_amount, 1 AS side FROM rides
    UNION ALL
    SELECT pickup_borough, dropoff_borough, trip_status, fare_amount, -1 FROM (${ride_deduplication})
)
SELECT pickup_borough, dropoff_borough, count(*) FILTER (side = 1) AS summary_trips,
       count(*) FILTER (side = -1) AS recounted_trips, sum(side)::BIGINT AS excess_trips,
       coalesce(sum(side * fare_amount), 0)::DECIMAL(22, 2) AS excess_fare
FROM sides
WHERE trip_status = 'completed'
GROUP BY pickup_borough, dropoff_borough
