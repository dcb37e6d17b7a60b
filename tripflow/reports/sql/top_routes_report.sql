SELECT row_number() OVER (ORDER BY count(*) DESC, pickup_borough, dropoff_borough)::INTEGER AS place,
       pickup_borough, dropoff_borough, count(*) AS total_trips,
       round(avg(round(trip_distance * 100))) / 100 AS avg_trip_distance,
       round(avg((fare_amount * 100)::DOUBLE)) / 100 AS avg_fare_amount, max(created_at) AS created_at
FROM rides
WHERE trip_status = 'completed'
GROUP BY pickup_borough, dropoff_borough
QUALIFY place <= 5
