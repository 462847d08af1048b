-- Author leaderboard over explicit ratings; mean rounded half up in integer arithmetic.
SELECT author, total_ratings,
    ((200 * total + total_ratings) // (2 * total_ratings)) / 100.0 AS avg_rating,
    unique_books_count
FROM (
    SELECT b.author, count(*) AS total_ratings, CAST(sum(r.book_rating) AS BIGINT) AS total,
        count(DISTINCT r.isbn) AS unique_books_count
    FROM stg_ratings r JOIN stg_books b ON r.isbn = b.isbn
    WHERE r.book_rating > 0
    GROUP BY b.author
    HAVING count(*) >= 10
)
ORDER BY avg_rating DESC, author ASC NULLS LAST
