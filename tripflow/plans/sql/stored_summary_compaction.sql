SELECT pickup_borough, dropoff_borough, total_trips, avg_trip_distance, avg_trip_duration_minutes, avg_fare_amount,
       array_to_string(list_sort(list_distinct([m FOR m IN string_split(payment_methods, ', ') IF m <> ''])), ', ')
           AS payment_methods,
       most_used_taxi_company,
       array_to_string(list_sort(list_distinct([m FOR m IN string_split(trip_status_summary, ', ') IF m <> ''])), ', ')
           AS trip_status_summary,
       array_to_string(list_sort(list_distinct([m FOR m IN string_split(rate_type_summary, ', ') IF m <> ''])), ', ')
           AS rate_type_summary,
       created_at, rows_found
FROM (
    SELECT *, count(*) OVER (PARTITION BY pickup_borough, dropoff_borough) AS rows_found
    FROM stored_summaries
    QUALIFY row_number() OVER (
        PARTITION BY pickup_borough, dropoff_borough
        ORDER BY created_at DESC, total_trips DESC, avg_trip_distance DESC, avg_trip_duration_minutes DESC,
                 avg_fare_amount DESC, payment_methods DESC, most_used_taxi_company DESC,
                 trip_status_summary DESC, rate_type_summary DESC
    ) = 1
)
