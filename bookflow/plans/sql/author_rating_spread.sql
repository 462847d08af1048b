SELECT author, count(*) AS ratings, avg(book_rating) AS avg_rating, stddev_pop(book_rating) AS stddev,
    min(book_rating) AS min_rating, max(book_rating) AS max_rating,
    quantile_cont(book_rating, 0.5) AS median
FROM mart_book_analytics GROUP BY author
