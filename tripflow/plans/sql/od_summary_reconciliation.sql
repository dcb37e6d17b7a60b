-- A row is published if its first run takes place and it lies after all that earlier runs saw.
WITH timed AS (
    SELECT *, (epoch_us(committed_at) + 599999999) // 600000000 AS run,
           run <= (SELECT max(epoch_us(committed_at)) // 600000000 FROM committed_rides) AS is_seen
    FROM committed_rides
), marked AS (
    SELECT *, max(created_at) FILTER (is_seen) OVER () AS mark,
           max(created_at) OVER (ORDER BY run RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
    FROM timed
), measured AS (
    SELECT pickup_borough, dropoff_borough, mark, is_seen AND (created_at > mark_before) IS NOT FALSE AS is_published,
           unnest([1, 2, 3]) AS measure,
           unnest([round(trip_distance * 100)::HUGEINT, trip_duration_minutes::HUGEINT * 100,
                   (fare_amount * 100)::HUGEINT]) AS cents
    FROM marked
    WHERE trip_status = 'completed' AND created_at <= mark
), sides AS (
    SELECT pickup_borough, dropoff_borough, mark, side, measure, count(*) AS trips,
           (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))))::DOUBLE / 100 AS mean
    FROM measured, (VALUES ('p'), ('r')) s(side)
    WHERE side = 'r' OR is_published
    GROUP BY pickup_borough, dropoff_borough, mark, side, measure
)
SELECT pickup_borough, dropoff_borough,
       coalesce(max(trips) FILTER (side = 'p'), 0) AS published_trips, max(trips) AS recounted_trips,
       max(mean) FILTER (side = 'p' AND measure = 1) AS published_avg_trip_distance,
       max(mean) FILTER (side = 'r' AND measure = 1) AS recounted_avg_trip_distance,
       max(mean) FILTER (side = 'p' AND measure = 2) AS published_avg_trip_duration_minutes,
       max(mean) FILTER (side = 'r' AND measure = 2) AS recounted_avg_trip_duration_minutes,
       max(mean) FILTER (side = 'p' AND measure = 3) AS published_avg_fare_amount,
       max(mean) FILTER (side = 'r' AND measure = 3) AS recounted_avg_fare_amount,
       mark
FROM sides
GROUP BY pickup_borough, dropoff_borough, mark
HAVING published_trips <> recounted_trips
