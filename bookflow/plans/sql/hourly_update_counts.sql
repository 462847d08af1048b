SELECT time_bucket(INTERVAL 1 HOUR, changed_at) AS window_start, count(*) AS updates,
    count(*) FILTER (WHERE o = 'upsert') AS upserts, count(*) FILTER (WHERE o = 'delete') AS deletes,
    count(DISTINCT {'u': user_id, 'k': k}) AS keys
FROM keyed_updates GROUP BY 1
