SELECT book_age_category, count(*) AS ratings, count(DISTINCT isbn) AS books, avg(book_rating) AS avg_rating
FROM mart_book_analytics GROUP BY book_age_category
