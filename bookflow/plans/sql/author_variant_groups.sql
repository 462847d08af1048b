SELECT name_key, list_sort(list(DISTINCT author)) AS variants, count(*) AS books
FROM (SELECT regexp_replace(lower(author), '[^\p{L}]', '', 'g') AS name_key, author FROM stg_books WHERE author IS NOT NULL)
GROUP BY name_key HAVING count(DISTINCT author) >= 2
