-- The 31 declared checks; failures are rows for not_null/expression/relationships and
-- distinct failing values for unique/accepted_values.
WITH r(model, check_type, column_name, severity, failures) AS (
    SELECT 'stg_books', 'expression', 'release_year', 'warn', count(*) FILTER (WHERE NOT coalesce(release_year BETWEEN 1300 AND {year}, true)) FROM stg_books
    UNION ALL SELECT 'stg_books', 'not_null', 'isbn', 'error', count(*) FILTER (WHERE isbn IS NULL) FROM stg_books
    UNION ALL SELECT 'stg_books', 'unique', 'isbn', 'warn', (SELECT count(*) FROM (SELECT isbn FROM stg_books WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(*) > 1))
    UNION ALL SELECT 'stg_users', 'expression', 'user_id', 'error', count(*) FILTER (WHERE user_id IS NULL) FROM stg_users
    UNION ALL SELECT 'stg_users', 'expression', 'age', 'warn', count(*) FILTER (WHERE NOT coalesce(age BETWEEN 5 AND 100, true)) FROM stg_users
    UNION ALL SELECT 'stg_users', 'not_null', 'user_id', 'error', count(*) FILTER (WHERE user_id IS NULL) FROM stg_users
    UNION ALL SELECT 'stg_users', 'unique', 'user_id', 'error', (SELECT count(*) FROM (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
    UNION ALL SELECT 'stg_ratings', 'expression', 'book_rating', 'warn', count(*) FILTER (WHERE NOT coalesce(book_rating BETWEEN 0 AND 10, true)) FROM stg_ratings
    UNION ALL SELECT 'stg_ratings', 'not_null', 'book_rating', 'error', count(*) FILTER (WHERE book_rating IS NULL) FROM stg_ratings
    UNION ALL SELECT 'stg_ratings', 'not_null', 'user_id', 'error', count(*) FILTER (WHERE user_id IS NULL) FROM stg_ratings
    UNION ALL SELECT 'stg_ratings', 'relationships', 'user_id', 'warn', count(*) FROM stg_ratings WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)
    UNION ALL SELECT 'int_books', 'expression', 'years_since_release', 'error', count(*) FILTER (WHERE NOT coalesce(years_since_release >= 0 OR years_since_release IS NULL, true)) FROM int_books
    UNION ALL SELECT 'int_books', 'not_null', 'isbn', 'error', count(*) FILTER (WHERE isbn IS NULL) FROM int_books
    UNION ALL SELECT 'int_books', 'unique', 'isbn', 'error', (SELECT count(*) FROM (SELECT isbn FROM int_books WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(*) > 1))
    UNION ALL SELECT 'int_books', 'accepted_values', 'book_age_category', 'error', count(DISTINCT book_age_category) FROM int_books WHERE book_age_category NOT IN ('Unknown', 'New Release (0-2 yrs)', 'Contemporary (3-10 yrs)', 'Modern (11-30 yrs)', 'Vintage (31-100 yrs)', 'Antique/Classic (>100 yrs)')
    UNION ALL SELECT 'int_users', 'not_null', 'user_id', 'error', count(*) FILTER (WHERE user_id IS NULL) FROM int_users
    UNION ALL SELECT 'int_users', 'unique', 'user_id', 'error', (SELECT count(*) FROM (SELECT user_id FROM int_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
    UNION ALL SELECT 'int_users', 'accepted_values', 'age_group', 'error', count(DISTINCT age_group) FROM int_users WHERE age_group NOT IN ('Unknown', 'Child (0-12)', 'Teen (13-19)', 'Young Adult (20-39)', 'Adult (40-59)', 'Senior (60+)')
    UNION ALL SELECT 'int_ratings', 'expression', 'book_rating', 'error', count(*) FILTER (WHERE NOT coalesce(book_rating BETWEEN 1 AND 10, true)) FROM int_ratings
    UNION ALL SELECT 'int_ratings', 'relationships', 'isbn', 'error', count(*) FROM int_ratings WHERE isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM int_books WHERE isbn IS NOT NULL)
    UNION ALL SELECT 'int_ratings', 'accepted_values', 'rating_sentiment', 'error', count(DISTINCT rating_sentiment) FROM int_ratings WHERE rating_sentiment NOT IN ('Low (1-3)', 'Medium (4-6)', 'High (7-8)', 'Excellent (9-10)')
    UNION ALL SELECT 'dim_books', 'not_null', 'isbn', 'error', count(*) FILTER (WHERE isbn IS NULL) FROM dim_books
    UNION ALL SELECT 'dim_books', 'unique', 'isbn', 'error', (SELECT count(*) FROM (SELECT isbn FROM dim_books WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(*) > 1))
    UNION ALL SELECT 'dim_users', 'not_null', 'user_id', 'error', count(*) FILTER (WHERE user_id IS NULL) FROM dim_users
    UNION ALL SELECT 'dim_users', 'unique', 'user_id', 'error', (SELECT count(*) FROM (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
    UNION ALL SELECT 'fct_ratings', 'not_null', 'book_rating', 'error', count(*) FILTER (WHERE book_rating IS NULL) FROM fct_ratings
    UNION ALL SELECT 'fct_ratings', 'relationships', 'isbn', 'error', count(*) FROM fct_ratings WHERE isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM dim_books WHERE isbn IS NOT NULL)
    UNION ALL SELECT 'fct_ratings', 'relationships', 'user_id', 'error', count(*) FROM fct_ratings WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL)
    UNION ALL SELECT 'mart_book_analytics', 'not_null', 'isbn', 'error', count(*) FILTER (WHERE isbn IS NULL) FROM mart_book_analytics
    UNION ALL SELECT 'mart_book_analytics', 'not_null', 'user_id', 'error', count(*) FILTER (WHERE user_id IS NULL) FROM mart_book_analytics
    UNION ALL SELECT 'mart_book_analytics', 'not_null', 'book_rating', 'error', count(*) FILTER (WHERE book_rating IS NULL) FROM mart_book_analytics
)
SELECT model, check_type, column_name, severity, CAST(failures AS BIGINT) AS failures,
    CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM r
