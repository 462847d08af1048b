-- One row per key whose winning change is an upsert.
SELECT user_id, k AS isbn, book_rating, changed_at AS updated_at FROM update_winners WHERE o = 'upsert'
