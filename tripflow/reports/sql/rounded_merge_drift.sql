WITH runs AS (
    SELECT pickup_borough, dropoff_borough, time_bucket(INTERVAL 10 MINUTE, created_at - INTERVAL 1 MICROSECOND) AS run,
           count(*) AS n, sum(fare_amount * 100)::DOUBLE AS cents
    FROM rides
    WHERE trip_status = 'completed' AND fare_amount IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT pickup_borough, dropoff_borough, count(*) AS runs, sum(n)::BIGINT AS trips,
           list_reduce(
               list([n, round(cents / n)] ORDER BY run),
               lambda a, b: [a[1] + b[1], round((a[1] * a[2] + b[1] * b[2]) / (a[1] + b[1]))]
           )[2] AS merged,
           round(sum(cents) / sum(n)) AS true_mean
    FROM runs
    GROUP BY pickup_borough, dropoff_borough
)
SELECT pickup_borough, dropoff_borough, runs, trips, (merged / 100)::DECIMAL(12, 2) AS merged_avg_fare,
       (true_mean / 100)::DECIMAL(12, 2) AS true_avg_fare, ((merged - true_mean) / 100)::DECIMAL(12, 2) AS drift
FROM pairs
