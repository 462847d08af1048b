WITH b AS (
    SELECT CAST(floor(release_year / 10) * 10 AS BIGINT) AS decade, count(*) AS books FROM dim_books GROUP BY 1
), r AS (
    SELECT CAST(floor(release_year / 10) * 10 AS BIGINT) AS decade, count(*) AS ratings, avg(book_rating) AS avg_rating
    FROM mart_book_analytics GROUP BY 1
)
SELECT b.decade, b.books, coalesce(r.ratings, 0) AS ratings, r.avg_rating
FROM b LEFT JOIN r ON b.decade IS NOT DISTINCT FROM r.decade
