-- Every rating with the time it held: the loaded state, then one state per moment of a valid change.
SELECT user_id, isbn, book_rating, valid_from, valid_to FROM (
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id, isbn ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM (
        SELECT user_id, regexp_replace(isbn, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS isbn,
            min(book_rating) AS book_rating, 'upsert' AS o, CAST(NULL AS TIMESTAMPTZ) AS valid_from
        FROM clean_ratings GROUP BY 1, 2
        UNION ALL
        SELECT user_id, k, book_rating, o, changed_at FROM (
            SELECT * FROM keyed_updates WHERE key_ok AND op_ok AND rating_ok
            QUALIFY row_number() OVER (PARTITION BY user_id, k, changed_at
                ORDER BY received_at DESC, (o = 'delete') DESC, book_rating DESC NULLS LAST) = 1)
    ))
WHERE o <> 'delete'
