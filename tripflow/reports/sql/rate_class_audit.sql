WITH classed AS (
    SELECT *, CASE WHEN contains(pickup_zone, 'Airport') OR contains(dropoff_zone, 'Airport') THEN 'airport'
                   WHEN hour(pickup_datetime) IN (7, 8, 9, 17, 18, 19) THEN 'peak_hours'
                   WHEN pickup_datetime IS NOT NULL THEN 'standard' END AS expected_rate_type
    FROM rides
)
SELECT rate_type, expected_rate_type, count(*) AS row_count,
       coalesce(sum(fare_amount), 0)::DECIMAL(22, 2) AS fare_total,
       coalesce(rate_type = expected_rate_type, false) AS agrees
FROM classed
GROUP BY rate_type, expected_rate_type
