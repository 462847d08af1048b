-- Best books overall by mean explicit rating (k = 10, at least 10 ratings).
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, ratings DESC, isbn) AS INTEGER) AS rank,
    isbn, title, author, ratings, avg_rating
FROM (
    SELECT isbn, min(title) AS title, min(author) AS author, count(*) AS ratings, avg(book_rating) AS avg_rating
    FROM mart_book_analytics GROUP BY isbn HAVING count(*) >= 10
)
QUALIFY rank <= 10
