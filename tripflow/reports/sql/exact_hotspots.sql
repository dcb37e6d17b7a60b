-- One row per hotspot with decimal coordinates.
SELECT borough, entry.name AS hotspot, entry.lat::DECIMAL(18, 6) AS lat, entry.lon::DECIMAL(18, 6) AS lon,
       entry.weight AS weight
FROM (SELECT borough, unnest(hotspots) AS entry FROM boroughs)
