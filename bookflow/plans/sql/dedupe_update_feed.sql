SELECT user_id, ISBN, book_rating, op, changed_at, min(received_at) AS received_at
FROM rating_updates GROUP BY user_id, ISBN, book_rating, op, changed_at
