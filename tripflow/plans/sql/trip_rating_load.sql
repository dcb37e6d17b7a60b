WITH ends AS (
    SELECT trip_id, trip_end, latitude, longitude, coalesce(hotspot, 'Street Location') AS zone,
           coalesce(h.borough, b.borough) AS borough
    FROM (${metered_ends})
    LEFT JOIN (${exact_hotspots}) h ON abs(lat - latitude) <= 0.001 AND abs(lon - longitude) <= 0.001
    LEFT JOIN (${exact_boxes}) b ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, trip_end
        ORDER BY abs(lat - latitude) + abs(lon - longitude), hotspot, h.borough, b.borough
    ) = 1
), measured AS (
    SELECT t.*, p AS pickup, d AS dropoff,
           greatest(round(69 * (abs(p.latitude - d.latitude) + abs(p.longitude - d.longitude)), 2), 0.1) AS miles,
           greatest(trunc(metered_minutes), 5)::INTEGER AS duration,
           CASE WHEN contains(p.zone, 'Airport') OR contains(d.zone, 'Airport') THEN 'airport'
                WHEN hour(pickup_datetime) IN (7, 8, 9, 17, 18, 19) THEN 'peak_hours'
                ELSE 'standard' END AS rate_type
    FROM (SELECT DISTINCT * FROM meter_trips) t
    JOIN ends p ON p.trip_id = t.trip_id AND p.trip_end = 'pickup'
    JOIN ends d ON d.trip_id = t.trip_id AND d.trip_end = 'dropoff'
    WHERE pickup_datetime IS NOT NULL AND metered_minutes IS NOT NULL
      AND p.latitude + p.longitude + d.latitude + d.longitude IS NOT NULL
)
SELECT trip_id, pickup_datetime, pickup_datetime + to_minutes(duration) AS dropoff_datetime, passenger_count,
       miles::DOUBLE AS trip_distance, duration AS trip_duration_minutes,
       pickup.latitude::DOUBLE AS pickup_latitude, pickup.longitude::DOUBLE AS pickup_longitude,
       pickup.borough AS pickup_borough, pickup.zone AS pickup_zone,
       dropoff.latitude::DOUBLE AS dropoff_latitude, dropoff.longitude::DOUBLE AS dropoff_longitude,
       dropoff.borough AS dropoff_borough, dropoff.zone AS dropoff_zone,
       round((base_fare + per_mile * miles + per_minute * duration + coalesce(airport_surcharge, 0))::DECIMAL(28, 4)
             * (1 + coalesce(tip_pct, 0)) * 1.08, 2)::DECIMAL(12, 2) AS fare_amount,
       payment_method, taxi_company, rate_type, trip_status
FROM measured
JOIN rate_card USING (rate_type)
