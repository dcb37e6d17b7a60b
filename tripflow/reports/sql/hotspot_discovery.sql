WITH RECURSIVE ends AS (
    SELECT unnest([pickup_latitude, dropoff_latitude]) AS lat, unnest([pickup_longitude, dropoff_longitude]) AS lon,
           unnest([pickup_zone, dropoff_zone]) AS zone_label
    FROM rides
), dense AS (
    SELECT floor(round(lat * 1e6) / 1000)::BIGINT AS y, floor(round(lon * 1e6) / 1000)::BIGINT AS x,
           count(*) AS n, sum(lat) AS lat_sum, sum(lon) AS lon_sum
    FROM ends
    WHERE zone_label = 'Street Location' AND lat + lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
    GROUP BY y, x
    QUALIFY n >= 2 AND n * 10000 >= sum(n) OVER ()
), connected(y, x, other_y, other_x) AS (
    SELECT y, x, y, x FROM dense
    UNION
    SELECT c.y, c.x, d.y, d.x
    FROM connected c
    JOIN dense d ON d.y BETWEEN c.other_y - 1 AND c.other_y + 1 AND d.x BETWEEN c.other_x - 1 AND c.other_x + 1
)
SELECT anchor[1] AS anchor_y, anchor[2] AS anchor_x, count(*) AS cells, sum(n)::BIGINT AS points,
       sum(lat_sum) / sum(n) AS latitude, sum(lon_sum) / sum(n) AS longitude
FROM (SELECT y, x, min([other_y, other_x]) AS anchor FROM connected GROUP BY y, x)
JOIN dense USING (y, x)
GROUP BY anchor
