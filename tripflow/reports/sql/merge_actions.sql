WITH sides AS (
    SELECT pickup_borough, dropoff_borough, total_trips AS stored, 0 AS arrived FROM (${stored_summary_compaction})
    UNION ALL
    SELECT pickup_borough, dropoff_borough, 0, 1 FROM (${new_rides}) WHERE trip_status = 'completed'
)
SELECT pickup_borough, dropoff_borough,
       CASE WHEN sum(arrived) = 0 THEN 'kept' WHEN sum(stored) = 0 THEN 'inserted' ELSE 'updated' END AS merge_action,
       sum(stored)::BIGINT AS stored_trips, sum(arrived)::BIGINT AS new_trips,
       sum(stored + arrived)::BIGINT AS total_trips
FROM sides
GROUP BY ALL
