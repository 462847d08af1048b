-- One (raw_name, clean_country) per lower-cased name; an alias beats a canonical name,
-- then the least value wins.
SELECT raw_name, clean_country
FROM (
    SELECT lower(country_name) AS raw_name, country_name AS clean_country, 1 AS src FROM countries
    UNION ALL
    SELECT lower(alias), country, 0 FROM country_aliases
)
QUALIFY row_number() OVER (PARTITION BY raw_name ORDER BY src, clean_country) = 1
