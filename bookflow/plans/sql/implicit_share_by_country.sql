SELECT country, count(*) AS ratings, count(*) FILTER (WHERE book_rating = 0) AS implicit,
    count(*) FILTER (WHERE book_rating = 0) / count(*) AS share
FROM mart_book_geography GROUP BY country
