SELECT book_rating, count(*) AS ratings, count(*) / sum(count(*)) OVER () AS share
FROM mart_book_analytics GROUP BY book_rating
