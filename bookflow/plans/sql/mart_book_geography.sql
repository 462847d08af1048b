-- Every staged rating of a known book and reader, zeros included.
SELECT b.title, b.author, u.country, u.city, r.book_rating, u.age
FROM stg_ratings r
JOIN stg_books b ON r.isbn = b.isbn
JOIN int_users u ON r.user_id = u.user_id
