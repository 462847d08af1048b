-- The last valid change per (user_id, trimmed ISBN).
SELECT * FROM keyed_updates
WHERE key_ok AND op_ok AND rating_ok
QUALIFY row_number() OVER (PARTITION BY user_id, k
    ORDER BY changed_at DESC, received_at DESC, (o = 'delete') DESC, book_rating DESC NULLS LAST) = 1
