WITH written AS (
    SELECT DISTINCT isbn, upper(regexp_replace(isbn, '[^A-Za-z0-9]', '', 'g')) AS p
    FROM (SELECT isbn FROM int_books UNION ALL SELECT isbn FROM stg_ratings) WHERE isbn IS NOT NULL
), sums AS (
    SELECT isbn, p,
        regexp_full_match(p, '978[0-9]{10}') AND coalesce(list_sum(list_transform(range(0, 13),
            lambda i: coalesce(TRY_CAST(substring(p, i + 1, 1) AS INTEGER), 0) * CASE WHEN i % 2 = 0 THEN 1 ELSE 3 END)), 1) % 10 = 0 AS long,
        (11 - list_sum(list_transform(range(0, 9), lambda i: coalesce(TRY_CAST(substring(p, i + 4, 1) AS INTEGER), 0) * (10 - i))) % 11) % 11 AS digit
    FROM written
), forms AS (
    SELECT isbn, CASE WHEN long THEN substring(p, 4, 9) || CASE WHEN digit = 10 THEN 'X' ELSE CAST(CAST(digit AS INTEGER) AS VARCHAR) END ELSE p END AS plain
    FROM sums
), alike AS (
    SELECT plain, min(isbn) AS isbn FROM forms WHERE plain <> '' AND isbn IN (SELECT isbn FROM int_books) GROUP BY plain
)
SELECT r.user_id, coalesce(b.isbn, a.isbn) AS isbn, r.isbn AS given_isbn, r.book_rating
FROM stg_ratings r
LEFT JOIN (SELECT DISTINCT isbn FROM int_books) b ON r.isbn = b.isbn
LEFT JOIN forms f ON r.isbn = f.isbn
LEFT JOIN alike a ON f.plain = a.plain
WHERE r.book_rating > 0 AND coalesce(b.isbn, a.isbn) IS NOT NULL AND r.user_id IN (SELECT user_id FROM int_users)
