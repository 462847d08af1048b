-- Staged books: one row per trimmed ISBN, compact author initials, plausible release year.
WITH s AS (
    SELECT
        regexp_replace(isbn, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS isbn,
        title,
        lower(regexp_replace(regexp_replace(author, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
            '\.[ \t\n\r\f\v]+', '.', 'g')) AS a_low,
        publisher,
        CAST(CASE WHEN year BETWEEN 1300 AND {year} THEN year END AS BIGINT) AS release_year,
        image_url_large AS book_poster,
        ingested_at
    FROM clean_books
)
SELECT isbn, title,
    CASE WHEN a_low IS NOT NULL THEN array_to_string(list_transform(
        regexp_extract_all(a_low, '([\p{L}\p{Nd}'']+|[^\p{L}\p{Nd}''])', 1),
        lambda t: upper(substring(t, 1, 1)) || substring(t, 2)), '') END AS author,
    publisher, release_year, book_poster, ingested_at
FROM s
QUALIFY row_number() OVER (
    PARTITION BY isbn
    ORDER BY title NULLS LAST, author NULLS LAST, publisher NULLS LAST, release_year NULLS LAST,
             book_poster NULLS LAST) = 1
