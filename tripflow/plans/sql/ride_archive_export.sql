SELECT created_at::DATE AS ingest_date, count(*) AS row_count, count(DISTINCT ride_id) AS distinct_rides,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       coalesce(sum(fare_amount), 0)::DECIMAL(22, 2) AS fare_total
FROM rides
GROUP BY ALL
