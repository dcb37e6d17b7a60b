SELECT ride_id, count(*) AS deliveries, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       list_sort(list_distinct(flatten(list(checked.reasons)))) AS reasons
FROM (${checked_deliveries}) AS checked
WHERE ride_id NOT IN (SELECT ride_id FROM rides)
GROUP BY ride_id
HAVING bool_and(len(checked.reasons) > 0)
