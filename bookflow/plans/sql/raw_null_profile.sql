SELECT 'books_raw' AS table_name, column_name, null_count FROM (
    UNPIVOT (SELECT count(*) FILTER (WHERE ISBN IS NULL) AS ISBN, count(*) FILTER (WHERE title IS NULL) AS title,
        count(*) FILTER (WHERE author IS NULL) AS author, count(*) FILTER (WHERE year IS NULL) AS year,
        count(*) FILTER (WHERE publisher IS NULL) AS publisher,
        count(*) FILTER (WHERE image_url_small IS NULL) AS image_url_small,
        count(*) FILTER (WHERE image_url_medium IS NULL) AS image_url_medium,
        count(*) FILTER (WHERE image_url_large IS NULL) AS image_url_large FROM books_raw)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'users_raw', column_name, null_count FROM (
    UNPIVOT (SELECT count(*) FILTER (WHERE user_id IS NULL) AS user_id, count(*) FILTER (WHERE location IS NULL) AS location,
        count(*) FILTER (WHERE age IS NULL) AS age FROM users_raw)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'ratings_raw', column_name, null_count FROM (
    UNPIVOT (SELECT count(*) FILTER (WHERE user_id IS NULL) AS user_id, count(*) FILTER (WHERE ISBN IS NULL) AS ISBN,
        count(*) FILTER (WHERE book_rating IS NULL) AS book_rating FROM ratings_raw)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
