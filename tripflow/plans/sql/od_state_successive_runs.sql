WITH trips AS (
    SELECT *, count(*) OVER (PARTITION BY pickup_borough, dropoff_borough, taxi_company) AS company_trips
    FROM rides
    WHERE trip_status = 'completed'
)
SELECT pickup_borough, dropoff_borough, count(*) AS trips,
       coalesce(sum(trip_distance::DECIMAL(18, 2)), 0)::DECIMAL(22, 2) AS sum_distance,
       count(trip_distance) AS n_distance,
       coalesce(sum(trip_duration_minutes), 0)::BIGINT AS sum_duration, count(trip_duration_minutes) AS n_duration,
       coalesce(sum(fare_amount), 0)::DECIMAL(22, 2) AS sum_fare, count(fare_amount) AS n_fare,
       list_sort(list_distinct(list(nullif(payment_method, '')))) AS payment_methods,
       list_sort(list_distinct(list(nullif(rate_type, '')))) AS rate_types,
       first(taxi_company ORDER BY company_trips DESC, taxi_company)
           FILTER (taxi_company IS NOT NULL) AS most_used_taxi_company,
       max(CASE WHEN created_at <= '2026-02-16' THEN 1 WHEN created_at <= '2026-03-02' THEN 2 ELSE 3 END) AS last_run
FROM trips
GROUP BY pickup_borough, dropoff_borough
