WITH b AS (SELECT publisher, count(*) AS books FROM dim_books GROUP BY publisher),
r AS (
    SELECT publisher, count(*) AS ratings, avg(book_rating) AS avg_rating, count(DISTINCT user_id) AS readers
    FROM mart_book_analytics GROUP BY publisher
)
SELECT b.publisher, b.books, coalesce(r.ratings, 0) AS ratings, r.avg_rating, coalesce(r.readers, 0) AS readers
FROM b LEFT JOIN r ON b.publisher IS NOT DISTINCT FROM r.publisher
