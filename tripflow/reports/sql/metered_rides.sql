-- Completed rides with a distance, a duration and a known rate type, priced before tip and tax.
SELECT rides.*,
       (base_fare + per_mile * trip_distance::DECIMAL(12, 2) + per_minute * trip_duration_minutes
        + coalesce(airport_surcharge, 0))::DECIMAL(28, 4) AS metered
FROM rides
JOIN rate_card USING (rate_type)
WHERE trip_status = 'completed' AND metered IS NOT NULL
