-- Stored row count per loaded table: the rows of its cleaned dataset.
SELECT 'books' AS table_name, (SELECT count(*) FROM clean_books) AS row_count
UNION ALL SELECT 'users', (SELECT count(*) FROM clean_users)
UNION ALL SELECT 'ratings', (SELECT count(*) FROM clean_ratings)
