WITH trips AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, ride_id, pickup_borough, pickup_datetime,
           pickup_latitude::DECIMAL(18, 6) AS a, pickup_longitude::DECIMAL(18, 6) AS b,
           dropoff_latitude::DECIMAL(18, 6) AS c, dropoff_longitude::DECIMAL(18, 6) AS d
    FROM rides
    WHERE trip_status = 'completed' AND pickup_datetime IS NOT NULL AND a + b + c + d IS NOT NULL
), poolable AS (
    SELECT DISTINCT t.row_no
    FROM trips t
    JOIN trips o
      ON o.pickup_datetime BETWEEN t.pickup_datetime - INTERVAL 10 MINUTE AND t.pickup_datetime + INTERVAL 10 MINUTE
    WHERE o.ride_id <> t.ride_id AND greatest(abs(o.a - t.a), abs(o.b - t.b), abs(o.c - t.c), abs(o.d - t.d)) <= 0.002
)
SELECT pickup_borough, pickup_datetime::DATE AS pickup_date, count(*) AS trips, count(p.row_no) AS poolable_trips,
       count(p.row_no) / count(*) AS poolable_share
FROM trips t
LEFT JOIN poolable p ON p.row_no = t.row_no
GROUP BY ALL
