SELECT title_key, author, list_sort(list(DISTINCT isbn)) AS isbns, count(DISTINCT isbn) AS books
FROM (
    SELECT trim(regexp_replace(lower(title), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS title_key, author, isbn
    FROM int_books WHERE title IS NOT NULL AND author IS NOT NULL
)
GROUP BY title_key, author HAVING count(DISTINCT isbn) >= 2
