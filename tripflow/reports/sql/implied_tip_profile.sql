-- Fare and untipped fare are taken in millionths, so that the percentage is rounded in integers.
WITH amounts AS (
    SELECT payment_method, (fare_amount * 1000000)::HUGEINT AS fare, (metered * 1080000)::HUGEINT AS untipped
    FROM (${metered_rides})
    WHERE metered > 0 AND fare_amount IS NOT NULL
), tips AS (
    SELECT payment_method, (sign(fare) * ((200 * abs(fare) + untipped) // (2 * untipped)) - 100)::BIGINT AS tip
    FROM amounts
)
SELECT payment_method, count(*) AS trips,
       count(*) FILTER (tip < 0) AS undercharged_trips, count(*) FILTER (tip = 0) AS untipped_trips,
       list(tip ORDER BY tip)[(trips + 3) // 4] AS p25_tip_percent,
       list(tip ORDER BY tip)[(trips + 1) // 2] AS p50_tip_percent,
       list(tip ORDER BY tip)[(3 * trips + 3) // 4] AS p75_tip_percent
FROM tips
GROUP BY payment_method
