SELECT user_id, count(*) AS ratings, avg(book_rating) AS avg_rating, min(book_rating) AS min_rating,
    max(book_rating) AS max_rating, count(DISTINCT author) AS distinct_authors
FROM mart_book_analytics GROUP BY user_id
