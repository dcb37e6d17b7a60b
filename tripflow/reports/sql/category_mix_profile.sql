WITH categories AS (
    SELECT unnest(['trip_status', 'passenger_count', 'payment_method', 'taxi_company', 'rate_type', 'borough_scope'])
               AS field_name,
           unnest([trip_status, passenger_count::VARCHAR, payment_method, taxi_company, rate_type,
                   CASE pickup_borough = dropoff_borough WHEN true THEN 'intra' WHEN false THEN 'cross' END])
               AS category
    FROM rides
)
SELECT field_name, category, count(*) AS row_count, count(*) / (SELECT count(*) FROM rides) AS row_share
FROM categories
GROUP BY field_name, category
