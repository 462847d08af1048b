WITH editions AS (
    SELECT DISTINCT trim(regexp_replace(lower(title), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS title_key, author, isbn
    FROM int_books WHERE isbn IS NOT NULL AND title IS NOT NULL AND author IS NOT NULL
), rated AS (
    SELECT e.*, f.user_id, f.book_rating FROM editions e LEFT JOIN fct_ratings f ON e.isbn = f.isbn
), ranked AS (
    SELECT title_key, author, isbn, row_number() OVER (PARTITION BY title_key, author ORDER BY count(user_id) DESC, isbn) AS place
    FROM rated GROUP BY title_key, author, isbn
)
SELECT title_key, author, count(DISTINCT r.isbn) AS editions, count(user_id) AS ratings, count(DISTINCT user_id) AS readers,
    avg(book_rating) AS avg_rating, any_value(m.isbn) AS main_isbn
FROM rated r JOIN (SELECT * FROM ranked WHERE place = 1) m USING (title_key, author)
GROUP BY title_key, author
