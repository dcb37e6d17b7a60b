-- The summary of all completed rides, without the time of the run.
-- Means are taken over whole hundredths, where a half is exact and so rounds away from zero.
WITH trips AS (
    SELECT *, count(*) OVER (PARTITION BY pickup_borough, dropoff_borough, taxi_company) AS company_trips
    FROM rides
    WHERE trip_status = 'completed'
)
SELECT pickup_borough, dropoff_borough, count(*) AS total_trips,
       round(avg(round(trip_distance * 100))) / 100 AS avg_trip_distance,
       round(avg(trip_duration_minutes * 100::DOUBLE)) / 100 AS avg_trip_duration_minutes,
       round(avg((fare_amount * 100)::DOUBLE)) / 100 AS avg_fare_amount,
       array_to_string(list_sort(list_distinct(list(nullif(payment_method, '')))), ', ') AS payment_methods,
       first(taxi_company ORDER BY company_trips DESC, taxi_company)
           FILTER (taxi_company IS NOT NULL) AS most_used_taxi_company,
       'completed' AS trip_status_summary,
       array_to_string(list_sort(list_distinct(list(nullif(rate_type, '')))), ', ') AS rate_type_summary
FROM trips
GROUP BY pickup_borough, dropoff_borough
