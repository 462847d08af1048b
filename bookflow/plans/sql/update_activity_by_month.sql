-- Change-feed activity per UTC month of change time.
SELECT CAST(date_trunc('month', changed_at AT TIME ZONE 'UTC') AS DATE) AS month,
    count(*) AS changes, count(DISTINCT user_id) AS readers,
    count(*) FILTER (WHERE key_ok AND op_ok AND rating_ok AND o = 'upsert') AS upserts,
    count(*) FILTER (WHERE key_ok AND op_ok AND rating_ok AND o = 'delete') AS deletes,
    count(*) FILTER (WHERE NOT (key_ok AND op_ok AND coalesce(rating_ok, false))) AS invalid,
    avg(book_rating) FILTER (WHERE key_ok AND op_ok AND rating_ok AND o = 'upsert') AS avg_upsert_rating
FROM keyed_updates GROUP BY 1
