SELECT trim(lower(replace(replace(replace(CASE WHEN len(p) >= 1 THEN p[len(p)] END, ',', ''), '"', ''), '\', '')), ' ') AS token,
    count(DISTINCT user_id) AS readers
FROM (SELECT user_id, regexp_split_to_array(location, ',[ \t\n\r\f\v]*') AS p FROM clean_users WHERE country = 'Unknown')
GROUP BY 1
