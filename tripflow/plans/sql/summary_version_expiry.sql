SELECT version_no, pickup_datetime::DATE AS pickup_date, pickup_borough, dropoff_borough, count(*) AS total_trips,
       coalesce(sum(fare_amount), 0)::DECIMAL(22, 2) AS fare_total
FROM rides
JOIN (VALUES (2, TIMESTAMP '2026-02-23'), (3, TIMESTAMP '2026-03-02'), (4, TIMESTAMP 'infinity')) v(version_no, up_to)
  ON created_at <= up_to
WHERE trip_status = 'completed' AND pickup_datetime IS NOT NULL
GROUP BY ALL
