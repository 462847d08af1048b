-- Explicit ratings standing at the end of each month with a valid change, per book.
SELECT CAST(m.month AS DATE) AS month, h.isbn, count(*) AS ratings, avg(h.book_rating) AS avg_rating
FROM (SELECT DISTINCT date_trunc('month', changed_at AT TIME ZONE 'UTC') AS month FROM keyed_updates WHERE key_ok AND op_ok AND rating_ok) m
JOIN rating_history h
    ON (h.valid_from IS NULL OR (h.valid_from AT TIME ZONE 'UTC') < m.month + INTERVAL 1 MONTH)
    AND (h.valid_to IS NULL OR (h.valid_to AT TIME ZONE 'UTC') >= m.month + INTERVAL 1 MONTH)
WHERE h.isbn IS NOT NULL AND h.book_rating > 0
GROUP BY 1, 2
