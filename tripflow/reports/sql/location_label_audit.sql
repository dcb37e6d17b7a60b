WITH ends AS (
    SELECT taxi_company, unnest(['pickup', 'dropoff']) AS trip_end,
           unnest([pickup_latitude, dropoff_latitude])::DECIMAL(18, 6) AS latitude,
           unnest([pickup_longitude, dropoff_longitude])::DECIMAL(18, 6) AS longitude,
           unnest([pickup_zone, dropoff_zone]) AS zone_label, unnest([pickup_borough, dropoff_borough]) AS borough_label
    FROM rides
), checked AS (
    SELECT end_no, taxi_company, trip_end,
           bool_or(zone_label = 'Street Location' OR zone_label = hotspot) AS zone_fits,
           bool_or(borough_label = h.borough OR borough_label = b.borough) AS borough_fits,
           count(h.borough) + count(b.borough) AS matches
    FROM (SELECT *, row_number() OVER () AS end_no FROM ends WHERE latitude + longitude IS NOT NULL)
    LEFT JOIN (${exact_hotspots}) h ON abs(lat - latitude) <= 0.001 AND abs(lon - longitude) <= 0.001
    LEFT JOIN (${exact_boxes}) b ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
    GROUP BY ALL
)
SELECT taxi_company, trip_end, count(*) AS ends_checked, count(*) FILTER (zone_fits IS NOT TRUE) AS zone_misfits,
       count(*) FILTER (borough_fits IS NOT TRUE) AS borough_misfits, count(*) FILTER (matches = 0) AS outside_catalogue
FROM checked
GROUP BY ALL
