WITH trips AS (
    SELECT * FROM rides WHERE trip_status = 'completed' AND dropoff_datetime > pickup_datetime
), pickups AS (
    SELECT taxi_company, pickup_datetime, (
        SELECT count(*)
        FROM trips t
        WHERE t.taxi_company IS NOT DISTINCT FROM p.taxi_company
          AND t.pickup_datetime <= p.pickup_datetime AND p.pickup_datetime < t.dropoff_datetime
    ) AS under_way
    FROM trips p
)
SELECT taxi_company, pickup_datetime::DATE AS pickup_date, count(*) AS trips, max(under_way) AS peak_trips,
       first(pickup_datetime ORDER BY under_way DESC, pickup_datetime) AS peak_at
FROM pickups
GROUP BY ALL
