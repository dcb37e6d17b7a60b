SELECT pickup_borough, dropoff_borough, created_at AS valid_from, lead(created_at) OVER pair AS valid_to,
       max(total_trips) AS total_trips, count(DISTINCT total_trips) AS distinct_totals, count(*) AS row_count,
       max(total_trips) - lag(max(total_trips)) OVER pair AS trips_added
FROM stored_summaries
GROUP BY pickup_borough, dropoff_borough, created_at
WINDOW pair AS (PARTITION BY pickup_borough, dropoff_borough ORDER BY created_at)
