-- One row per model: skipped when an ancestor has a failing error check, else its row
-- count and number of failing error checks.
WITH errs AS (
    SELECT model, count(*) FILTER (WHERE severity = 'error' AND failures > 0) AS n FROM quality_report GROUP BY model
), ancestry(model, ancestor) AS (
    VALUES ('int_books', 'stg_books'), ('int_users', 'stg_users'),
        ('int_ratings', 'stg_ratings'), ('int_ratings', 'int_books'), ('int_ratings', 'stg_books'),
        ('int_ratings', 'int_users'), ('int_ratings', 'stg_users'),
        ('dim_books', 'int_books'), ('dim_books', 'stg_books'), ('dim_users', 'int_users'), ('dim_users', 'stg_users'),
        ('fct_ratings', 'int_ratings'), ('fct_ratings', 'stg_ratings'), ('fct_ratings', 'int_books'),
        ('fct_ratings', 'stg_books'), ('fct_ratings', 'int_users'), ('fct_ratings', 'stg_users'),
        ('mart_book_analytics', 'fct_ratings'), ('mart_book_analytics', 'dim_books'), ('mart_book_analytics', 'dim_users'),
        ('mart_book_analytics', 'int_ratings'), ('mart_book_analytics', 'stg_ratings'), ('mart_book_analytics', 'int_books'),
        ('mart_book_analytics', 'stg_books'), ('mart_book_analytics', 'int_users'), ('mart_book_analytics', 'stg_users'),
        ('mart_book_geography', 'stg_ratings'), ('mart_book_geography', 'stg_books'),
        ('mart_book_geography', 'int_users'), ('mart_book_geography', 'stg_users'),
        ('mart_top_authors', 'stg_ratings'), ('mart_top_authors', 'stg_books'),
        ('mart_final_book_analytics', 'fct_ratings'), ('mart_final_book_analytics', 'dim_books'),
        ('mart_final_book_analytics', 'dim_users'), ('mart_final_book_analytics', 'int_ratings'),
        ('mart_final_book_analytics', 'stg_ratings'), ('mart_final_book_analytics', 'int_books'),
        ('mart_final_book_analytics', 'stg_books'), ('mart_final_book_analytics', 'int_users'),
        ('mart_final_book_analytics', 'stg_users')
), skipped AS (
    SELECT DISTINCT a.model FROM ancestry a JOIN errs e ON a.ancestor = e.model WHERE e.n > 0
), counts(model, n) AS (
    SELECT 'stg_books', (SELECT count(*) FROM stg_books)
    UNION ALL SELECT 'stg_users', (SELECT count(*) FROM stg_users)
    UNION ALL SELECT 'stg_ratings', (SELECT count(*) FROM stg_ratings)
    UNION ALL SELECT 'int_books', (SELECT count(*) FROM int_books)
    UNION ALL SELECT 'int_users', (SELECT count(*) FROM int_users)
    UNION ALL SELECT 'int_ratings', (SELECT count(*) FROM int_ratings)
    UNION ALL SELECT 'dim_books', (SELECT count(*) FROM dim_books)
    UNION ALL SELECT 'dim_users', (SELECT count(*) FROM dim_users)
    UNION ALL SELECT 'fct_ratings', (SELECT count(*) FROM fct_ratings)
    UNION ALL SELECT 'mart_book_analytics', (SELECT count(*) FROM mart_book_analytics)
    UNION ALL SELECT 'mart_book_geography', (SELECT count(*) FROM mart_book_geography)
    UNION ALL SELECT 'mart_top_authors', (SELECT count(*) FROM mart_top_authors)
    UNION ALL SELECT 'mart_final_book_analytics', (SELECT count(*) FROM mart_final_book_analytics)
)
SELECT c.model,
    CASE WHEN s.model IS NULL THEN 'built' ELSE 'skipped' END AS status,
    CASE WHEN s.model IS NULL THEN c.n END AS row_count,
    CASE WHEN s.model IS NULL THEN coalesce(e.n, 0) END AS error_failures
FROM counts c LEFT JOIN skipped s ON c.model = s.model LEFT JOIN errs e ON c.model = e.model
