-- Both ends of every metered trip, rounded from the coordinates' decimal text.
SELECT trip_id, 'pickup' AS trip_end, pickup_latitude::VARCHAR::DECIMAL(18, 6) AS latitude,
       pickup_longitude::VARCHAR::DECIMAL(18, 6) AS longitude
FROM meter_trips
UNION
SELECT trip_id, 'dropoff', dropoff_latitude::VARCHAR::DECIMAL(18, 6), dropoff_longitude::VARCHAR::DECIMAL(18, 6)
FROM meter_trips
