-- Feed rows that cannot be applied, with the first failing reason.
SELECT user_id, ISBN, book_rating, op, changed_at, received_at,
    CASE WHEN NOT key_ok THEN 'bad_key' WHEN NOT op_ok THEN 'bad_op' ELSE 'bad_rating' END AS reason
FROM keyed_updates
WHERE NOT (key_ok AND op_ok AND coalesce(rating_ok, false))
