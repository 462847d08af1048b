-- Staged ratings: trimmed ISBN, BIGINT rating, nothing dropped.
SELECT user_id, regexp_replace(isbn, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS isbn,
    CAST(book_rating AS BIGINT) AS book_rating, ingested_at
FROM clean_ratings
