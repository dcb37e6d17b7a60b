WITH banded AS (
    SELECT taxi_company, trip_duration_minutes AS minutes, trip_distance::DECIMAL(18, 2) AS miles,
           minutes < greatest(floor(1.6 * miles), 5) AS is_too_fast,
           minutes - greatest(floor(16 * miles), 5) AS excess
    FROM rides
    WHERE trip_status = 'completed' AND trip_distance >= 0.1 AND minutes IS NOT NULL
)
SELECT taxi_company, count(*) AS trips, count(*) FILTER (is_too_fast) AS too_fast_trips,
       count(*) FILTER (excess > 0) AS too_slow_trips, sum(greatest(excess, 0))::BIGINT AS excess_minutes,
       (too_fast_trips + too_slow_trips) / trips AS implausible_share
FROM banded
GROUP BY taxi_company
