-- Cities with the most explicit ratings within each country (k = 10).
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY ratings DESC, city ASC NULLS LAST) AS INTEGER) AS rank,
    city, ratings, readers
FROM (
    SELECT country, city, count(*) AS ratings, count(DISTINCT user_id) AS readers
    FROM mart_book_analytics GROUP BY country, city
)
QUALIFY rank <= 10
