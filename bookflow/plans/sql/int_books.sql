-- Books with canonical author, years since release, age band and format.
WITH canon AS (
    SELECT DISTINCT b.isbn, b.title, coalesce(a.canonical_author, b.author) AS author, b.publisher,
        b.release_year, b.book_poster, b.ingested_at
    FROM stg_books b
    LEFT JOIN (SELECT DISTINCT raw_author, canonical_author FROM author_aliases) a ON b.author = a.raw_author
)
SELECT *,
    {year} - release_year AS years_since_release,
    CASE WHEN {year} - release_year IS NULL THEN 'Unknown'
         WHEN {year} - release_year <= 2 THEN 'New Release (0-2 yrs)'
         WHEN {year} - release_year <= 10 THEN 'Contemporary (3-10 yrs)'
         WHEN {year} - release_year <= 30 THEN 'Modern (11-30 yrs)'
         WHEN {year} - release_year <= 100 THEN 'Vintage (31-100 yrs)'
         ELSE 'Antique/Classic (>100 yrs)' END AS book_age_category,
    CASE WHEN contains(lower(title), 'anthology') OR contains(lower(title), 'collection') THEN 'Collection/Anthology'
         WHEN regexp_matches(lower(title), '(^|[^A-Za-z0-9_])((volume|book|part)([^A-Za-z0-9_]|$)|vol\.[A-Za-z0-9_])')
              THEN 'Series/Volume'
         WHEN contains(lower(title), 'edition') THEN 'Special Edition'
         ELSE 'Standard Format' END AS book_format
FROM canon
