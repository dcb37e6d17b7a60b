WITH assigned AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, created_at - INTERVAL 1 MICROSECOND) + INTERVAL 10 MINUTE AS run_at,
           CASE WHEN trip_status = 'completed' THEN [pickup_borough, dropoff_borough] END AS pair
    FROM rides
), runs AS (
    SELECT run_at, count(*) AS new_rows, count(pair) AS new_completed_trips,
           count(DISTINCT pair) FILTER (run_at = first_run) AS inserted_pairs,
           count(DISTINCT pair) FILTER (run_at > first_run) AS updated_pairs
    FROM (SELECT *, min(run_at) OVER (PARTITION BY pair) AS first_run FROM assigned)
    GROUP BY run_at
)
SELECT *, sum(inserted_pairs) OVER (ORDER BY run_at)::BIGINT AS final_pairs,
       sum(new_completed_trips) OVER (ORDER BY run_at)::BIGINT AS total_trips
FROM runs
