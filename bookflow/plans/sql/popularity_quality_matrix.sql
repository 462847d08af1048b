SELECT popularity_category, avg_rating_category, count(DISTINCT isbn) AS books
FROM (SELECT DISTINCT isbn, popularity_category, avg_rating_category FROM mart_final_book_analytics)
GROUP BY popularity_category, avg_rating_category
