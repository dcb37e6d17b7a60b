SELECT ride_id, created_at, taxi_company,
       list_sort([c.rule_name FOR c IN checks IF c.kept IS NOT TRUE]) AS failed_rules
FROM (${rule_checks})
WHERE len(failed_rules) > 0
