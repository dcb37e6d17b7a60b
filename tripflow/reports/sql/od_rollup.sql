SELECT ['pair', 'pickup', 'dropoff', 'total'][grouping(pickup_borough, dropoff_borough) + 1] AS rollup_level,
       pickup_borough, dropoff_borough, count(*) AS total_trips, count(DISTINCT taxi_company) AS companies,
       round(avg(round(trip_distance * 100))) / 100 AS avg_trip_distance,
       round(avg(trip_duration_minutes * 100::DOUBLE)) / 100 AS avg_trip_duration_minutes,
       round(avg((fare_amount * 100)::DOUBLE)) / 100 AS avg_fare_amount
FROM rides
WHERE trip_status = 'completed'
GROUP BY CUBE (pickup_borough, dropoff_borough)
