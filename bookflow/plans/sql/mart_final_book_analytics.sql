-- The wide table plus per-book, per-book-and-country, per-author and per-country statistics.
WITH base AS (
    SELECT user_id, isbn, book_rating, rating_sentiment, ingested_at, title, author, publisher,
        release_year, book_age_category, book_format, book_poster, age_group, country, city, is_full_profile
    FROM mart_book_analytics
), bc AS (
    SELECT isbn, country, count(*) AS n, avg(book_rating) AS a FROM base WHERE country IS NOT NULL GROUP BY ALL
), bg AS (
    SELECT isbn, count(*) AS n, avg(book_rating) AS a FROM base GROUP BY ALL
), au AS (
    SELECT author, count(*) AS n, avg(book_rating) AS a FROM base GROUP BY ALL
), co AS (
    SELECT country, count(*) AS n, avg(book_rating) AS a FROM base GROUP BY ALL
)
SELECT base.*,
    bc.n AS ratings_count_country, bc.a AS avg_rating_country,
    bg.n AS ratings_count_global, bg.a AS avg_rating_global,
    CASE WHEN bg.n >= 100 THEN 'Popular' WHEN bg.n >= 20 THEN 'Moderate' ELSE 'Niche' END AS popularity_category,
    CASE WHEN bg.a >= 8 THEN 'Excellent' WHEN bg.a >= 6 THEN 'Good' WHEN bg.a >= 4 THEN 'Average'
         ELSE 'Low Rated' END AS avg_rating_category,
    au.a AS author_avg_rating, au.n AS author_total_ratings,
    co.a AS country_avg_rating, co.n AS country_total_ratings
FROM base
LEFT JOIN bc ON base.isbn = bc.isbn AND base.country = bc.country
LEFT JOIN bg ON base.isbn IS NOT DISTINCT FROM bg.isbn
LEFT JOIN au ON base.author IS NOT DISTINCT FROM au.author
LEFT JOIN co ON base.country IS NOT DISTINCT FROM co.country
