SELECT isbn, count(*) AS ratings, avg(book_rating) AS avg_rating
FROM stream_apply_rating_updates WHERE book_rating > 0 GROUP BY isbn
