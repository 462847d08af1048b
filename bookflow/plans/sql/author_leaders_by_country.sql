-- Top canonical authors within each reader country (k = 5, at least 10 ratings).
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY avg_rating DESC, ratings DESC, author ASC NULLS LAST) AS INTEGER) AS rank,
    author, ratings, avg_rating
FROM (
    SELECT country, author, count(*) AS ratings, avg(book_rating) AS avg_rating
    FROM mart_book_analytics GROUP BY country, author HAVING count(*) >= 10
)
QUALIFY rank <= 5
