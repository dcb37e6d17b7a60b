WITH entries AS (
    SELECT borough, generate_subscripts(hotspots, 1)::INTEGER AS list_index, unnest(hotspots, recursive := true)
    FROM boroughs
), located AS (
    SELECT *, (
        SELECT coalesce(list(b.borough ORDER BY b.borough), [])
        FROM boroughs b
        WHERE lat BETWEEN b.bounds.lat_min AND b.bounds.lat_max AND lon BETWEEN b.bounds.lon_min AND b.bounds.lon_max
    ) AS containing_boroughs
    FROM entries
)
SELECT borough, list_index, name AS hotspot, lat, lon, weight, weight / sum(weight) OVER () AS weight_share,
       containing_boroughs, list_contains(containing_boroughs, borough) AS in_own_box
FROM located
