SELECT age_group, count(*) AS ratings, count(DISTINCT user_id) AS readers, avg(book_rating) AS avg_rating
FROM mart_book_analytics GROUP BY age_group
