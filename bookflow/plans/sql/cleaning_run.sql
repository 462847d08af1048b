-- Rows read, written and dropped per cleaned dataset, and rows treated as shifted.
SELECT dataset, rows_read, rows_written, rows_read - rows_written AS duplicates_dropped, shifted_rows
FROM (
    SELECT 'books' AS dataset, (SELECT count(*) FROM books_raw) AS rows_read,
        (SELECT count(*) FROM clean_books) AS rows_written,
        (SELECT count(*) FROM books_raw WHERE length(author) = 4 AND regexp_full_match(author, '[0-9]{4}')) AS shifted_rows
    UNION ALL
    SELECT 'users', (SELECT count(*) FROM users_raw), (SELECT count(*) FROM clean_users), 0
    UNION ALL
    SELECT 'ratings', (SELECT count(*) FROM ratings_raw), (SELECT count(*) FROM clean_ratings), 0
)
