WITH routes AS (
    SELECT pickup_zone, dropoff_zone, sum(n)::BIGINT AS trips, count(*) AS companies,
           list(taxi_company ORDER BY n DESC, taxi_company) AS ranking, list(n ORDER BY n DESC) AS counts
    FROM (
        SELECT pickup_zone, dropoff_zone, taxi_company, count(*) AS n
        FROM rides
        WHERE trip_status = 'completed' AND taxi_company IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT pickup_zone, dropoff_zone, trips, companies, ranking[1] AS leader, counts[1] AS leader_trips,
       counts[1] / trips AS leader_share, ranking[2] AS runner_up, counts[2] AS runner_up_trips
FROM routes
