WITH outcomes AS (SELECT unnest(checks, recursive := true) FROM (${rule_checks}))
SELECT r.rule_name, count(o.rule_name) AS rows_checked,
       count(o.rule_name) FILTER (kept IS NOT TRUE) AS rows_failed,
       count(o.rule_name) FILTER (kept IS NULL) AS rows_null
FROM unnest(['distance', 'duration', 'end_time', 'passengers', 'fare',
             'payment_method', 'taxi_company', 'rate_type', 'trip_status']) r(rule_name)
LEFT JOIN outcomes o ON o.rule_name = r.rule_name
GROUP BY r.rule_name
