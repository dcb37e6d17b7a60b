SELECT pickup_zone, dropoff_zone, ride_id, taxi_company, fare_amount, created_at
FROM rides
WHERE trip_status = 'completed' AND taxi_company IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pickup_zone, dropoff_zone ORDER BY created_at DESC, ride_id DESC, taxi_company DESC, fare_amount DESC
) = 1
