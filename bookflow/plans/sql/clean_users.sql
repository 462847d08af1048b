-- Cleaned users: age parsed as a 32-bit float and truncated, city/region/country derived
-- from the location, one row per user_id.
WITH parsed AS (
    SELECT user_id, location,
        TRY_CAST(regexp_replace(age, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS FLOAT) AS f
    FROM users_raw
), typed AS (
    SELECT user_id, location,
        CASE WHEN f IS NULL OR isnan(f) OR isinf(f) OR f >= 2147483648.0 OR f < -2147483648.0 THEN NULL
             ELSE CAST(trunc(f) AS INTEGER) END AS age
    FROM parsed
), one AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY location NULLS LAST, age NULLS LAST) = 1
), parts AS (
    SELECT *, regexp_split_to_array(location, ',[ \t\n\r\f\v]*') AS p FROM one
), tokens AS (
    SELECT *, len(p) AS n,
        trim(lower(replace(replace(replace(p[1], ',', ''), '"', ''), '\', '')), ' ') AS c_first,
        trim(lower(replace(replace(replace(p[2], ',', ''), '"', ''), '\', '')), ' ') AS c_second,
        trim(lower(replace(replace(replace(CASE WHEN len(p) >= 1 THEN p[len(p)] END, ',', ''), '"', ''), '\', '')), ' ') AS c_last,
        trim(lower(replace(replace(replace(CASE WHEN len(p) >= 2 THEN p[len(p) - 1] END, ',', ''), '"', ''), '\', '')), ' ') AS c_ntl
    FROM parts
), labelled AS (
    SELECT *,
        CASE WHEN n >= 3 AND regexp_matches(p[1], '[0-9]') THEN c_second ELSE c_first END AS c_city
    FROM tokens
)
SELECT
    user_id, location, age,
    CASE WHEN age < 5 OR age > 100 THEN 1 ELSE 0 END AS age_anomaly,
    CASE WHEN c_city IS NULL OR c_city IN ('', 'n/a', 'null', 'none', 'unknown') THEN 'Unknown'
         WHEN c_city IN ('ny', 'nyc', 'la', 'dc', 'sf', 'usa', 'uk', 'uae', 'eu') THEN upper(c_city)
         ELSE array_to_string(list_transform(string_split(c_city, ' '),
              lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), ' ') END AS city,
    CASE WHEN coalesce(n, 0) < 2 THEN 'Unknown'
         WHEN c_ntl IS NULL OR c_ntl IN ('', 'n/a', 'null', 'none', 'unknown') THEN 'Unknown'
         WHEN c_ntl IN ('ny', 'nyc', 'la', 'dc', 'sf', 'usa', 'uk', 'uae', 'eu') THEN upper(c_ntl)
         ELSE array_to_string(list_transform(string_split(c_ntl, ' '),
              lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), ' ') END AS region,
    coalesce(l.clean_country, 'Unknown') AS country,
    TIMESTAMP '{as_of}' AS ingested_at
FROM labelled LEFT JOIN country_lookup l ON l.raw_name = labelled.c_last
