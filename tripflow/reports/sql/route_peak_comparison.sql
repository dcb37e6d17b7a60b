WITH trips AS (
    SELECT *, hour(pickup_datetime) IN (7, 8, 9, 17, 18, 19) AS peak
    FROM rides
    WHERE trip_status = 'completed' AND pickup_datetime IS NOT NULL
      AND trip_distance >= 0.1 AND trip_duration_minutes >= 5
)
SELECT pickup_borough, dropoff_borough,
       count(*) FILTER (peak) AS peak_trips, count(*) FILTER (NOT peak) AS offpeak_trips,
       60 * sum(trip_distance) FILTER (peak) / sum(trip_duration_minutes) FILTER (peak) AS peak_mph,
       60 * sum(trip_distance) FILTER (NOT peak) / sum(trip_duration_minutes) FILTER (NOT peak) AS offpeak_mph,
       median(trip_duration_minutes) FILTER (peak) AS peak_median_minutes,
       median(trip_duration_minutes) FILTER (NOT peak) AS offpeak_median_minutes,
       peak_mph / offpeak_mph AS speed_ratio
FROM trips
GROUP BY pickup_borough, dropoff_borough
