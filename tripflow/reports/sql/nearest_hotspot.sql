WITH nearest AS (
    SELECT trip_id, trip_end,
           min({'gap': abs(lat - latitude) + abs(lon - longitude), 'hotspot': hotspot, 'borough': borough}) AS best,
           count(*) FILTER (abs(lat - latitude) <= 0.001 AND abs(lon - longitude) <= 0.001) AS in_reach
    FROM (${metered_ends})
    LEFT JOIN (${exact_hotspots}) ON true
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
)
SELECT trip_id, trip_end, best.hotspot AS hotspot, best.borough AS borough,
       round(69 * best.gap, 2)::DOUBLE AS miles, in_reach::INTEGER AS hotspots_in_reach
FROM nearest
