WITH ends AS (
    SELECT *, count(*) OVER (PARTITION BY zone_name, is_pickup, date_trunc('hour', moment)) AS hour_trips
    FROM (${completed_ends})
    WHERE contains(zone_name, 'Airport')
)
SELECT zone_name AS airport_zone, if(is_pickup, 'from_airport', 'to_airport') AS direction,
       moment::DATE AS service_date, count(*) AS trips, coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
       coalesce(sum(fare_amount), 0)::DECIMAL(22, 2) AS fare_total,
       first(hour(moment) ORDER BY hour_trips DESC, moment)::INTEGER AS busiest_hour
FROM ends
GROUP BY ALL
