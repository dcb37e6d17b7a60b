WITH companies AS (
    SELECT date_trunc('week', pickup_datetime)::DATE AS week_start, pickup_borough, taxi_company,
           count(*) FILTER (trip_status = 'completed') AS completed_trips,
           count(*) FILTER (trip_status = 'cancelled') AS cancelled_trips,
           avg((trip_status = 'cancelled')::INTEGER) AS cancellation_rate,
           coalesce(sum(fare_amount) FILTER (trip_status = 'completed'), 0)::DECIMAL(22, 2) AS fare_total
    FROM rides
    WHERE pickup_datetime IS NOT NULL AND taxi_company IS NOT NULL AND trip_status IN ('completed', 'cancelled')
    GROUP BY ALL
)
SELECT *, completed_trips / nullif(sum(completed_trips) OVER market, 0) AS market_share,
       rank() OVER (market ORDER BY completed_trips DESC)::INTEGER AS place
FROM companies
WINDOW market AS (PARTITION BY week_start, pickup_borough)
