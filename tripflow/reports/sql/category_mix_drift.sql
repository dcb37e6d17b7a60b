WITH labels AS (
    SELECT pickup_borough, date_trunc('week', created_at)::DATE AS week_start,
           unnest(['payment_method', 'taxi_company', 'rate_type', 'trip_status']) AS field_name,
           unnest([payment_method, taxi_company, rate_type, trip_status]) AS label
    FROM rides
), shares AS (
    SELECT pickup_borough, week_start, field_name, label, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough, week_start, field_name) AS share
    FROM labels
    GROUP BY pickup_borough, week_start, field_name, label
), overlap AS (
    -- Half the summed differences of two mixes is one less the share that they have in common.
    SELECT a.pickup_borough, a.week_start, a.field_name, sum(a.n)::BIGINT AS row_count,
           sum(least(a.share, coalesce(b.share, 0))) AS in_common
    FROM shares a
    LEFT JOIN shares b
      ON b.pickup_borough IS NOT DISTINCT FROM a.pickup_borough AND b.week_start = a.week_start - 7
     AND b.field_name = a.field_name AND b.label IS NOT DISTINCT FROM a.label
    GROUP BY ALL
)
SELECT pickup_borough, week_start, field_name, row_count,
       CASE WHEN lag(week_start) OVER (PARTITION BY pickup_borough, field_name ORDER BY week_start) = week_start - 7
            THEN 1 - in_common END AS mix_shift
FROM overlap
