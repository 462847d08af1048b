-- Each fact row with its book and reader attributes.
SELECT f.book_rating, f.rating_sentiment, f.isbn, b.title, b.author, b.publisher, b.release_year,
    b.book_age_category, b.book_format, b.book_poster, f.user_id, u.age_group, u.country, u.city,
    u.is_full_profile, f.ingested_at
FROM fct_ratings f
LEFT JOIN dim_books b ON f.isbn = b.isbn
LEFT JOIN dim_users u ON f.user_id = u.user_id
