WITH ends AS (
    SELECT * FROM (${completed_ends}) WHERE taxi_company IS NOT NULL AND zone_name NOT IN ('', 'Street Location')
), waits AS (
    SELECT d.zone_name, (epoch_us(p.moment) - epoch_us(d.moment)) / 60e6 AS wait
    FROM (SELECT * FROM ends WHERE NOT is_pickup) d
    ASOF LEFT JOIN (SELECT * FROM ends WHERE is_pickup) p
      ON p.taxi_company = d.taxi_company AND p.zone_name = d.zone_name AND d.moment < p.moment
)
SELECT zone_name AS dropoff_zone, count(*) AS dropoffs, count(*) FILTER (wait <= 60) AS followed,
       avg(wait) FILTER (wait <= 60) AS avg_wait_minutes
FROM waits
GROUP BY zone_name
