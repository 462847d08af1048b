-- Staged users: plausible age only, location kept as full_location.
SELECT CAST(user_id AS BIGINT) AS user_id,
    CAST(CASE WHEN age BETWEEN 5 AND 100 THEN age END AS BIGINT) AS age,
    country, city, region, location AS full_location, ingested_at
FROM clean_users
