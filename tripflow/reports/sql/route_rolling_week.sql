WITH trips AS (
    SELECT *, pickup_datetime::DATE AS pickup_date
    FROM rides
    WHERE trip_status = 'completed' AND pickup_datetime IS NOT NULL
)
SELECT d.pickup_borough, d.dropoff_borough, d.pickup_date,
       count(*) FILTER (t.pickup_date = d.pickup_date) AS trips,
       count(*) FILTER (t.pickup_date >= d.pickup_date - 6) AS week_trips,
       avg(fare_amount) FILTER (t.pickup_date >= d.pickup_date - 6) AS week_avg_fare,
       count(*) FILTER (t.pickup_date <= d.pickup_date - 7) AS prior_week_trips,
       week_trips / nullif(prior_week_trips, 0) AS week_ratio
FROM (SELECT DISTINCT pickup_borough, dropoff_borough, pickup_date FROM trips) d
JOIN trips t
  ON t.pickup_borough IS NOT DISTINCT FROM d.pickup_borough AND t.dropoff_borough IS NOT DISTINCT FROM d.dropoff_borough
 AND t.pickup_date BETWEEN d.pickup_date - 13 AND d.pickup_date
GROUP BY d.pickup_borough, d.dropoff_borough, d.pickup_date
