-- Pairs of books with at least five common readers.
WITH readers AS (SELECT DISTINCT user_id, isbn FROM fct_ratings),
sizes AS (SELECT isbn, count(*) AS n FROM readers GROUP BY isbn),
pairs AS (
    SELECT a.isbn AS isbn_a, b.isbn AS isbn_b, count(*) AS common_readers
    FROM readers a JOIN readers b ON a.user_id = b.user_id AND a.isbn < b.isbn
    GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT isbn_a, isbn_b, common_readers, common_readers / (a.n + b.n - common_readers) AS jaccard
FROM pairs JOIN sizes a ON a.isbn = isbn_a JOIN sizes b ON b.isbn = isbn_b
