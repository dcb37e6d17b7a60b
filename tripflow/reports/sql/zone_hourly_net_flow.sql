WITH hours AS (
    SELECT zone_name, date_trunc('hour', moment) AS hour_start, count(*) FILTER (is_pickup) AS departures,
           count(*) FILTER (NOT is_pickup) AS arrivals
    FROM (${completed_ends})
    WHERE zone_name NOT IN ('', 'Street Location')
    GROUP BY ALL
)
SELECT *, arrivals - departures AS net_arrivals,
       sum(net_arrivals) OVER (PARTITION BY zone_name, hour_start::DATE ORDER BY hour_start)::BIGINT AS running_net
FROM hours
