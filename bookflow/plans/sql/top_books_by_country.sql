-- Best books within each reader country (k = 10, at least 10 ratings there).
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY avg_rating DESC, ratings DESC, isbn) AS INTEGER) AS rank,
    isbn, title, ratings, avg_rating
FROM (
    SELECT country, isbn, min(title) AS title, count(*) AS ratings, avg(book_rating) AS avg_rating
    FROM mart_book_analytics GROUP BY country, isbn HAVING count(*) >= 10
)
QUALIFY rank <= 10
