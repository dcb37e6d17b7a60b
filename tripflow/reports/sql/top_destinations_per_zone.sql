SELECT pickup_zone,
       row_number() OVER (PARTITION BY pickup_zone ORDER BY count(*) DESC, dropoff_borough, dropoff_zone)::INTEGER
           AS place,
       dropoff_borough, dropoff_zone, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone) AS trip_share
FROM rides
WHERE trip_status = 'completed' AND pickup_zone NOT IN ('', 'Street Location')
GROUP BY pickup_zone, dropoff_borough, dropoff_zone
QUALIFY place <= 5
