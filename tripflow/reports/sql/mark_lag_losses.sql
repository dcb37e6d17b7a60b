WITH assigned AS (
    SELECT sent_at, time_bucket(INTERVAL 10 MINUTE, received_at - INTERVAL 1 MICROSECOND) AS run
    FROM ride_feed
    WHERE sent_at IS NOT NULL
), marked AS (
    SELECT *, max(sent_at) OVER (ORDER BY run RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS mark
    FROM assigned
)
SELECT lag_minutes, count(sent_at) AS deliveries,
       count(*) FILTER (sent_at <= mark - to_minutes(lag_minutes)) AS missed,
       count(DISTINCT run) FILTER (sent_at <= mark - to_minutes(lag_minutes)) AS runs_affected,
       missed / nullif(deliveries, 0) AS missed_share
FROM unnest([0, 1, 10, 60, 180, 1440]) lags(lag_minutes)
LEFT JOIN marked ON true
GROUP BY lag_minutes
