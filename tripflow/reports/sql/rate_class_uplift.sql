SELECT pickup_borough, hour(pickup_datetime)::INTEGER AS pickup_hour, r.rate_type, count(*) AS trips,
       round(sum(metered), 2)::DECIMAL(22, 2) AS at_own_rates,
       round(sum(base_fare + per_mile * trip_distance::DECIMAL(12, 2) + per_minute * trip_duration_minutes
                 + coalesce(airport_surcharge, 0)), 2)::DECIMAL(22, 2) AS at_standard_rates,
       (at_own_rates - at_standard_rates)::DECIMAL(22, 2) AS uplift
FROM (${metered_rides}) r
JOIN rate_card standard ON standard.rate_type = 'standard'
WHERE r.rate_type IN ('peak_hours', 'airport') AND pickup_datetime IS NOT NULL
GROUP BY pickup_borough, pickup_hour, r.rate_type
