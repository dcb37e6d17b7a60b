WITH published AS (
    SELECT 'after_stop' AS seen_at, *, max(created_at) OVER () AS mark FROM rides WHERE created_at <= '2026-02-23'
    UNION ALL
    SELECT 'after_restart', *, max(created_at) OVER () FROM rides
)
SELECT seen_at, pickup_borough, dropoff_borough, count(*) AS total_trips,
       coalesce(sum(fare_amount), 0)::DECIMAL(22, 2) AS fare_total, mark
FROM published
WHERE trip_status = 'completed'
GROUP BY ALL
