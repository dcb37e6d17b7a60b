-- Completed rides with all four coordinates and the cells, 0.005 degrees wide, of both ends.
SELECT *,
       floor(round(pickup_latitude * 1e6) / 5000)::BIGINT AS pickup_y,
       floor(round(pickup_longitude * 1e6) / 5000)::BIGINT AS pickup_x,
       floor(round(dropoff_latitude * 1e6) / 5000)::BIGINT AS dropoff_y,
       floor(round(dropoff_longitude * 1e6) / 5000)::BIGINT AS dropoff_x
FROM rides
WHERE trip_status = 'completed' AND pickup_y + pickup_x + dropoff_y + dropoff_x IS NOT NULL
