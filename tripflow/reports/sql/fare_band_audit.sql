SELECT ride_id, created_at, taxi_company, rate_type, fare_amount,
       round(metered * 1.08, 2)::DECIMAL(12, 2) AS lowest_fare,
       round(metered * 1.25 * 1.08, 2)::DECIMAL(12, 2) AS highest_fare,
       CASE WHEN fare_amount < lowest_fare THEN 'under' WHEN fare_amount > highest_fare THEN 'over' END AS finding,
       (fare_amount - if(finding = 'under', lowest_fare, highest_fare))::DECIMAL(12, 2) AS gap
FROM (${metered_rides})
WHERE finding IS NOT NULL
