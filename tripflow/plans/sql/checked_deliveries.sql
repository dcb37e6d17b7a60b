-- Every delivery with its payload as a JSON object (or null) and the reasons why it is malformed.
WITH opened AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS sent
    FROM ride_feed
)
SELECT *,
       CASE WHEN coalesce(payload, '') = '' THEN ['no_payload']
            WHEN sent IS NULL THEN ['not_an_object']
            ELSE list_sort(
                [f FOR f IN ['pickup_datetime', 'dropoff_datetime']
                   IF (sent ->> f) <> coalesce(strftime(TRY_CAST(sent ->> f AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '?')]
                || [f FOR f IN ['passenger_count', 'trip_duration_minutes']
                      IF json_type(sent -> f) <> 'NULL'
                     AND (json_type(sent -> f) NOT LIKE '%BIGINT' OR TRY_CAST(sent ->> f AS INTEGER) IS NULL)]
                || [f FOR f IN ['trip_distance', 'pickup_latitude', 'pickup_longitude',
                                'dropoff_latitude', 'dropoff_longitude']
                      IF json_type(sent -> f) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                      OR abs(TRY_CAST(sent ->> f AS DOUBLE)) >= 1e9]
                || [f FOR f IN ['fare_amount']
                      IF NOT regexp_full_match(sent ->> f, ' *-?[0-9]{1,10}(\.[0-9]{1,2})? *')]
            )
       END AS reasons
FROM opened
