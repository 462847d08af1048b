-- Cleaned ratings with the feed applied: untouched keys kept, upsert winners added, deletes removed.
SELECT c.user_id, c.isbn, c.book_rating, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM clean_ratings c
WHERE NOT EXISTS (
    SELECT 1 FROM update_winners w
    WHERE w.user_id = c.user_id AND w.k = regexp_replace(c.isbn, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'))
UNION ALL
SELECT user_id, k, book_rating, changed_at FROM update_winners WHERE o = 'upsert'
