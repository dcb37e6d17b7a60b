SELECT pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, count(*) AS trips,
       coalesce(sum(fare_amount), 0)::DECIMAL(22, 2) AS fare_total, max(created_at) AS updated_at,
       CASE WHEN max(created_at) <= '2026-03-15' THEN 'kept'
            WHEN min(created_at) > '2026-03-15' THEN 'inserted'
            ELSE 'updated' END AS merge_action,
       max(max(created_at)) OVER (PARTITION BY pickup_borough) > '2026-03-15' AS borough_rewritten
FROM rides
WHERE trip_status = 'completed'
GROUP BY pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
