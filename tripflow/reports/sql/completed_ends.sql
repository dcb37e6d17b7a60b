-- The ends of completed rides whose time is known.
SELECT *
FROM (
    SELECT taxi_company, passenger_count, fare_amount, unnest([true, false]) AS is_pickup,
           unnest([pickup_zone, dropoff_zone]) AS zone_name, unnest([pickup_datetime, dropoff_datetime]) AS moment
    FROM rides
    WHERE trip_status = 'completed'
)
WHERE moment IS NOT NULL
