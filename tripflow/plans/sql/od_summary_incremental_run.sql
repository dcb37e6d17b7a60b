WITH entries AS (
    SELECT pickup_borough, dropoff_borough, total_trips AS trips,
           round(avg_trip_distance * 100) AS distance, round(avg_trip_duration_minutes * 100) AS duration,
           round(avg_fare_amount * 100) AS fare, string_split(payment_methods, ', ') AS payments,
           string_split(trip_status_summary, ', ') AS statuses, string_split(rate_type_summary, ', ') AS rates,
           most_used_taxi_company AS company, 0 AS votes, created_at
    FROM (${stored_summary_compaction})
    UNION ALL
    SELECT pickup_borough, dropoff_borough, 1, round(trip_distance * 100), trip_duration_minutes * 100::DOUBLE,
           (fare_amount * 100)::DOUBLE, [payment_method], [trip_status], [rate_type], taxi_company,
           count(*) OVER (PARTITION BY pickup_borough, dropoff_borough, taxi_company),
           (SELECT max(created_at) FROM rides)
    FROM (${new_rides})
    WHERE trip_status = 'completed'
)
SELECT pickup_borough, dropoff_borough, sum(trips)::BIGINT AS total_trips,
       round(sum(distance * trips) / sum(trips) FILTER (distance IS NOT NULL)) / 100 AS avg_trip_distance,
       round(sum(duration * trips) / sum(trips) FILTER (duration IS NOT NULL)) / 100 AS avg_trip_duration_minutes,
       round(sum(fare * trips) / sum(trips) FILTER (fare IS NOT NULL)) / 100 AS avg_fare_amount,
       array_to_string(list_sort([m FOR m IN list_distinct(flatten(list(payments))) IF m <> '']), ', ')
           AS payment_methods,
       first(company ORDER BY votes DESC, company) FILTER (company IS NOT NULL) AS most_used_taxi_company,
       array_to_string(list_sort([m FOR m IN list_distinct(flatten(list(statuses))) IF m <> '']), ', ')
           AS trip_status_summary,
       array_to_string(list_sort([m FOR m IN list_distinct(flatten(list(rates))) IF m <> '']), ', ')
           AS rate_type_summary,
       max(created_at) AS created_at
FROM entries
GROUP BY pickup_borough, dropoff_borough
