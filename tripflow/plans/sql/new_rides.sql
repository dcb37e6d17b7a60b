-- The rides stored after the last summary run.
SELECT * FROM rides WHERE created_at > ALL (SELECT max(created_at) FROM stored_summaries HAVING count(*) > 0)
