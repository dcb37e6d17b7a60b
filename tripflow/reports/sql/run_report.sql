SELECT (SELECT max(created_at) FROM stored_summaries) AS old_mark,
       coalesce(max(created_at), (SELECT max(created_at) FROM stored_summaries)) AS new_mark,
       (SELECT count(*) FROM rides) AS raw_rows,
       count(*) AS new_rows,
       count(*) FILTER (trip_status = 'completed') AS new_completed_trips,
       (SELECT count(*) FROM (${merge_actions}) WHERE merge_action = 'updated') AS updated_pairs,
       (SELECT count(*) FROM (${merge_actions})) AS final_pairs
FROM (${new_rides})
