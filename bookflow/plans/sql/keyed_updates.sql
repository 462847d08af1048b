-- The change feed with its trimmed ISBN key, normalised operation and validity.
SELECT *,
    (user_id IS NOT NULL AND k IS NOT NULL AND k <> '') AS key_ok,
    coalesce(o IN ('upsert', 'delete'), false) AS op_ok,
    (o = 'delete' OR (o = 'upsert' AND coalesce(book_rating BETWEEN 0 AND 10, false))) AS rating_ok
FROM (
    SELECT *, regexp_replace(ISBN, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS k,
        lower(regexp_replace(op, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS o
    FROM rating_updates
)
