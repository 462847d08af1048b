-- Explicit ratings of known books by known readers, with a sentiment band.
SELECT user_id, isbn, book_rating,
    CASE WHEN book_rating <= 3 THEN 'Low (1-3)' WHEN book_rating <= 6 THEN 'Medium (4-6)'
         WHEN book_rating <= 8 THEN 'High (7-8)' ELSE 'Excellent (9-10)' END AS rating_sentiment,
    'Explicit' AS rating_type, ingested_at
FROM stg_ratings
WHERE book_rating > 0
  AND isbn IN (SELECT isbn FROM int_books)
  AND user_id IN (SELECT user_id FROM int_users)
