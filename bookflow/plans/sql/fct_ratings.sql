SELECT user_id, isbn, book_rating, rating_sentiment, ingested_at FROM int_ratings
