SELECT trip_id, trip_end, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
       list_sort(list_distinct(list(borough))) AS matched_boroughs, count(borough)::INTEGER AS match_count
FROM (${metered_ends})
LEFT JOIN (${exact_boxes}) ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
GROUP BY ALL
