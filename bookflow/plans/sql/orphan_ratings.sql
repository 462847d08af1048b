SELECT coalesce(isbn IN (SELECT isbn FROM int_books), false) AS book_known,
    coalesce(user_id IN (SELECT user_id FROM int_users), false) AS user_known,
    count(*) AS ratings, count(*) FILTER (WHERE book_rating > 0) AS explicit_ratings
FROM stg_ratings GROUP BY 1, 2
