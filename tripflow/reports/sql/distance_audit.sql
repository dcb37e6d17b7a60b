WITH measured AS (
    SELECT taxi_company, trip_distance::DECIMAL(18, 2) AS reported,
           (abs(pickup_latitude - dropoff_latitude) + abs(pickup_longitude - dropoff_longitude))::DECIMAL(18, 6) AS gap,
           reported - greatest(round(69 * gap, 2), 0.1) AS excess
    FROM rides
    WHERE trip_status = 'completed' AND reported IS NOT NULL AND gap IS NOT NULL
)
SELECT taxi_company, count(*) AS trips, count(*) FILTER (excess > 0) AS longer_trips,
       count(*) FILTER (excess < 0) AS shorter_trips, sum(greatest(excess, 0))::DECIMAL(22, 2) AS excess_miles,
       longer_trips / trips AS longer_share
FROM measured
GROUP BY taxi_company
