WITH days AS (
    SELECT taxi_company, pickup_datetime::DATE AS pickup_date, count(*) AS trips,
           sum(fare_amount)::DECIMAL(22, 2) AS charged, round(sum(metered), 2)::DECIMAL(22, 2) AS metered,
           (round(sum(fare_amount * 800)::DOUBLE / 108) / 100)::DECIMAL(22, 2) AS tax
    FROM (${metered_rides})
    WHERE pickup_datetime IS NOT NULL AND fare_amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, (charged - metered - tax)::DECIMAL(22, 2) AS implied_tips FROM days
