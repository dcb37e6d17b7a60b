WITH ranked AS (
    SELECT *, row_number() OVER (alike ORDER BY fare_amount) AS place, count(*) OVER alike AS n
    FROM rides
    WHERE trip_status = 'completed' AND fare_amount IS NOT NULL
    WINDOW alike AS (PARTITION BY pickup_borough, dropoff_borough, rate_type)
)
SELECT ride_id, created_at, pickup_borough, dropoff_borough, rate_type, fare_amount,
       max(fare_amount) FILTER (place = ceil(n / 4)) OVER same_group AS lower_quartile,
       max(fare_amount) FILTER (place = ceil(3 * n / 4)) OVER same_group AS upper_quartile
FROM ranked
WHERE n >= 10
WINDOW same_group AS (PARTITION BY pickup_borough, dropoff_borough, rate_type)
QUALIFY greatest(lower_quartile - fare_amount, fare_amount - upper_quartile) > 3 * (upper_quartile - lower_quartile)
