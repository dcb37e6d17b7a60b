WITH counted AS (
    SELECT ride_id, sum(copies)::BIGINT AS copies, count(*) AS variants, min(first_at) AS first_created_at
    FROM (SELECT * EXCLUDE (created_at), count(*) AS copies, min(created_at) AS first_at FROM rides GROUP BY ALL)
    GROUP BY ride_id
)
SELECT *
FROM rides
JOIN counted USING (ride_id)
QUALIFY row_number() OVER (
    PARTITION BY ride_id
    ORDER BY created_at DESC, pickup_datetime DESC, dropoff_datetime DESC, passenger_count DESC,
             trip_distance DESC, trip_duration_minutes DESC, pickup_latitude DESC, pickup_longitude DESC,
             pickup_borough DESC, pickup_zone DESC, dropoff_latitude DESC, dropoff_longitude DESC,
             dropoff_borough DESC, dropoff_zone DESC, fare_amount DESC, payment_method DESC,
             taxi_company DESC, rate_type DESC, trip_status DESC
) = 1
