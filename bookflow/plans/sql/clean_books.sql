-- Cleaned books: shifted rows repaired, titles and authors fixed, one row per raw ISBN.
WITH src AS (
    SELECT *, coalesce(length(author) = 4 AND regexp_full_match(author, '[0-9]{4}'), false) AS shifted
    FROM books_raw
), fixed AS (
    SELECT
        ISBN AS isbn,
        CASE WHEN shifted THEN split_part(title, '";', 1) ELSE title END AS title,
        CASE WHEN shifted THEN CASE WHEN strpos(title, '";') > 0 THEN split_part(title, '";', 2) END
             ELSE author END AS author,
        CASE WHEN shifted THEN author ELSE year END AS year,
        CASE WHEN shifted THEN year ELSE publisher END AS publisher,
        image_url_small, image_url_medium,
        CASE WHEN shifted THEN image_url_medium ELSE image_url_large END AS image_url_large
    FROM src
), repaired AS (
    SELECT *,
        replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(title,
            'í²', 'ò'), 'í¨', 'è'), 'í¡', 'à'), 'Ã?Â©', 'é'), 'Ã?Â', 'à'),
            'Ã³', 'ó'), 'Ã±', 'ñ'), 'Ã¡', 'á'), 'Ã©', 'é'), 'Ã', 'í') AS t1,
        regexp_replace(year, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS y1,
        trim(author, ' ') AS a1
    FROM fixed
), spaced AS (
    SELECT *,
        regexp_replace(regexp_replace(regexp_replace(a1,
            '\.([^ \t\n\r\f\v])', '. \1', 'g'), '\.([^ \t\n\r\f\v])', '. \1', 'g'),
            '\.([^ \t\n\r\f\v])', '. \1', 'g') AS a2
    FROM repaired
), cleaned AS (
    SELECT
        isbn,
        trim(regexp_replace(replace(replace(replace(replace(t1, '\', ''), '"', ''), '&amp;', '&'), '/', ', '),
            '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS title,
        CASE WHEN a2 IS NOT NULL THEN array_to_string(
            list_transform(string_split(lower(a2), ' '), lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), ' ')
        END AS author,
        CASE WHEN regexp_full_match(y1, '[+-]?[0-9]+') THEN
            CASE WHEN TRY_CAST(y1 AS INTEGER) <> 0 AND TRY_CAST(y1 AS INTEGER) <= {year}
                 THEN TRY_CAST(y1 AS INTEGER) END
        END AS year,
        publisher, image_url_small, image_url_medium, image_url_large,
        TIMESTAMP '{as_of}' AS ingested_at
    FROM spaced
)
SELECT * FROM cleaned
QUALIFY row_number() OVER (
    PARTITION BY isbn
    ORDER BY title NULLS LAST, author NULLS LAST, year NULLS LAST, publisher NULLS LAST,
             image_url_small NULLS LAST, image_url_medium NULLS LAST, image_url_large NULLS LAST) = 1
