WITH windowed AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, created_at) - to_minutes(unnest([0, 10, 20, 30, 40, 50])) AS window_start,
           [c.rule_name FOR c IN checks IF c.kept IS NOT TRUE] AS failed
    FROM (${rule_checks})
), worst AS (
    SELECT window_start, rule_name AS worst_rule
    FROM (SELECT window_start, unnest(failed) AS rule_name FROM windowed)
    GROUP BY window_start, rule_name
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, rule_name) = 1
)
SELECT window_start, count(*) AS row_count, count(*) FILTER (len(failed) > 0) AS rows_failed,
       rows_failed / row_count AS failed_share, worst_rule
FROM windowed
LEFT JOIN worst USING (window_start)
GROUP BY window_start, worst_rule
