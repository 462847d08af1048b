SELECT country, book_rating, count(*) AS ratings, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM mart_book_analytics GROUP BY country, book_rating
