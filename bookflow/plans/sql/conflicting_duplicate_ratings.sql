SELECT user_id, regexp_replace(ISBN, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS isbn, count(*) AS rows,
    min(book_rating) AS min_rating, max(book_rating) AS max_rating
FROM ratings_raw GROUP BY 1, 2
HAVING count(DISTINCT book_rating) >= 2
