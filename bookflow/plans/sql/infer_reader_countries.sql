WITH known AS (
    SELECT region, country, count(*) AS n FROM int_users WHERE country <> 'Unknown' AND region <> 'Unknown' GROUP BY ALL
), shares AS (
    SELECT region, country, n / sum(n) OVER (PARTITION BY region) AS share, sum(n) OVER (PARTITION BY region) AS readers FROM known
), regions AS (
    SELECT region, country FROM shares WHERE readers >= 5 AND share >= 0.9
)
SELECT u.user_id,
    CASE WHEN u.country <> 'Unknown' THEN u.country ELSE coalesce(r.country, 'Unknown') END AS country,
    CASE WHEN u.country <> 'Unknown' THEN 'location' WHEN r.country IS NOT NULL THEN 'region' ELSE 'none' END AS country_source
FROM int_users u LEFT JOIN regions r ON u.region = r.region
