WITH s AS (
    SELECT 'books' AS source, isbn FROM stg_books
    UNION ALL
    SELECT 'ratings', isbn FROM stg_ratings
), c AS (
    SELECT source,
        CASE
          WHEN regexp_full_match(isbn, '[0-9]{9}[0-9Xx]') AND (
              list_sum(list_transform(range(0, 9), lambda i: (10 - i) * CAST(substring(isbn, i + 1, 1) AS INTEGER)))
              + CASE WHEN upper(substring(isbn, 10, 1)) = 'X' THEN 10 ELSE CAST(substring(isbn, 10, 1) AS INTEGER) END
          ) % 11 = 0 THEN 'isbn10'
          WHEN regexp_full_match(isbn, '97[89][0-9]{10}') AND
              list_sum(list_transform(range(0, 13), lambda i: CAST(substring(isbn, i + 1, 1) AS INTEGER) * CASE WHEN i % 2 = 0 THEN 1 ELSE 3 END)) % 10 = 0
              THEN 'isbn13'
          ELSE 'invalid' END AS isbn_class
    FROM s
)
SELECT source, isbn_class, count(*) AS rows FROM c GROUP BY ALL
