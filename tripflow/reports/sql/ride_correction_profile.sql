WITH ends AS (
    SELECT first(rides ORDER BY created_at, row_no) AS first_row, last(rides ORDER BY created_at, row_no) AS last_row
    FROM (SELECT *, row_number() OVER () AS row_no FROM (FROM rides ORDER BY ALL NULLS FIRST)) AS rides
    GROUP BY ride_id
), fields AS (
    SELECT *, unnest(json_keys(to_json(last_row))) AS field_name,
           (epoch_us(last_row.created_at) - epoch_us(first_row.created_at)) // 1000000 / 3600 AS hours_later
    FROM ends
)
SELECT last_row.taxi_company AS taxi_company, field_name, count(*) AS corrected_rides,
       avg(hours_later) AS avg_hours_later, max(hours_later) AS max_hours_later
FROM fields
WHERE field_name NOT IN ('created_at', 'row_no')
  AND (to_json(first_row) ->> field_name) IS DISTINCT FROM (to_json(last_row) ->> field_name)
GROUP BY ALL
