SELECT * FROM (${new_rides}) WHERE created_at <= (SELECT max(created_at) - INTERVAL 10 MINUTE FROM rides)
