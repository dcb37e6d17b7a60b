SELECT * EXCLUDE (created_at), min(created_at) AS created_at FROM rides GROUP BY ALL
