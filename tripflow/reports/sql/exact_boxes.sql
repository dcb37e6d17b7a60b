-- One row per borough with decimal edges.
SELECT borough, bounds.lat_min::DECIMAL(18, 6) AS lat_min, bounds.lat_max::DECIMAL(18, 6) AS lat_max,
       bounds.lon_min::DECIMAL(18, 6) AS lon_min, bounds.lon_max::DECIMAL(18, 6) AS lon_max
FROM boroughs
