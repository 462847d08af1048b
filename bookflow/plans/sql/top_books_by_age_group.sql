-- Best books within each reader age group (k = 5, at least 10 ratings there).
SELECT age_group, CAST(row_number() OVER (PARTITION BY age_group ORDER BY avg_rating DESC, ratings DESC, isbn) AS INTEGER) AS rank,
    isbn, ratings, avg_rating
FROM (
    SELECT age_group, isbn, count(*) AS ratings, avg(book_rating) AS avg_rating
    FROM mart_book_analytics GROUP BY age_group, isbn HAVING count(*) >= 10
)
QUALIFY rank <= 5
