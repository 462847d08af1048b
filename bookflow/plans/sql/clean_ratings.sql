-- Cleaned ratings: one row per exact raw (user_id, ISBN) pair with its least rating.
SELECT user_id, ISBN AS isbn, min(book_rating) AS book_rating, TIMESTAMP '{as_of}' AS ingested_at
FROM ratings_raw
GROUP BY user_id, ISBN
