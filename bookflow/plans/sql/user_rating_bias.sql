WITH m AS (SELECT isbn, avg(book_rating) AS book_mean FROM mart_book_analytics GROUP BY isbn)
SELECT w.user_id, count(*) AS ratings, avg(w.book_rating) AS avg_rating, avg(w.book_rating - m.book_mean) AS bias
FROM mart_book_analytics w JOIN m ON w.isbn = m.isbn
GROUP BY w.user_id
