WITH accepted AS MATERIALIZED (
    SELECT sent, date_trunc('week', received_at)::DATE AS week_start,
           count(*) OVER (PARTITION BY date_trunc('week', received_at)) AS in_week
    FROM (${checked_deliveries})
    WHERE len(reasons) = 0
)
SELECT week_start, field_name,
       field_name IN (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (ride_id, created_at) FROM rides))
           AS is_ride_field,
       count(*) AS deliveries, count(*) / in_week AS delivery_share
FROM (SELECT week_start, in_week, unnest(json_keys(sent)) AS field_name FROM accepted)
GROUP BY week_start, in_week, field_name
