SELECT 'books' AS dataset, count(*) AS rows, count(DISTINCT {'k': ISBN}) AS raw_keys,
    count(DISTINCT {'k': regexp_replace(ISBN, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')}) AS trimmed_keys,
    count(*) - count(DISTINCT {'k': ISBN}) AS removed
FROM books_raw
UNION ALL
SELECT 'users', count(*), count(DISTINCT {'k': user_id}), count(DISTINCT {'k': user_id}),
    count(*) - count(DISTINCT {'k': user_id})
FROM users_raw
UNION ALL
SELECT 'ratings', count(*), count(DISTINCT {'u': user_id, 'k': ISBN}),
    count(DISTINCT {'u': user_id, 'k': regexp_replace(ISBN, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')}),
    count(*) - count(DISTINCT {'u': user_id, 'k': ISBN})
FROM ratings_raw
