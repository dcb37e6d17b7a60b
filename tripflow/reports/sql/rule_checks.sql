-- Every ride with the outcome of each rule: true, false, or null where an input is missing.
WITH codes AS (SELECT coalesce(list([field_name, allowed_value]), []) AS listed FROM code_lists)
SELECT *, [
    {'rule_name': 'distance', 'kept': trip_distance >= 0.1},
    {'rule_name': 'duration', 'kept': trip_duration_minutes >= 5},
    {'rule_name': 'end_time', 'kept': dropoff_datetime = pickup_datetime + to_minutes(trip_duration_minutes)},
    {'rule_name': 'passengers', 'kept': passenger_count BETWEEN 1 AND 6},
    {'rule_name': 'fare', 'kept': fare_amount > 0}
] || [
    {'rule_name': code[1], 'kept': CASE WHEN code[2] IS NOT NULL THEN list_contains(listed, code) END}
    FOR code IN [['payment_method', payment_method], ['taxi_company', taxi_company],
                 ['rate_type', rate_type], ['trip_status', trip_status]]
] AS checks
FROM (SELECT *, (SELECT listed FROM codes) AS listed FROM rides)
