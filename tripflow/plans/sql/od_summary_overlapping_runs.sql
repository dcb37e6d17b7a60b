WITH trips AS (
    SELECT *, CASE WHEN created_at <= '2026-02-16' THEN 1 WHEN created_at <= '2026-03-02' THEN 2 ELSE 3 END AS added_in
    FROM rides
    WHERE trip_status = 'completed'
)
SELECT version_no, pickup_borough, dropoff_borough, count(*) AS total_trips,
       count(*) FILTER (added_in = version_no) AS added_trips,
       coalesce(sum(fare_amount), 0)::DECIMAL(22, 2) AS fare_total
FROM trips
JOIN (VALUES (1), (2), (3)) versions(version_no) ON added_in <= version_no
GROUP BY ALL
