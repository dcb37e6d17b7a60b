WITH flows AS (
    SELECT pickup_y, pickup_x, dropoff_y, dropoff_x, count(*) AS trips, avg(trip_duration_minutes) AS avg_minutes,
           coalesce(sum(fare_amount), 0)::DECIMAL(22, 2) AS fare_total
    FROM (${trips_between_cells})
    GROUP BY ALL
)
SELECT f.*, coalesce(back.trips, 0) AS return_trips
FROM flows f
LEFT JOIN flows back
  ON back.pickup_y = f.dropoff_y AND back.pickup_x = f.dropoff_x
 AND back.dropoff_y = f.pickup_y AND back.dropoff_x = f.pickup_x
