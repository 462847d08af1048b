SELECT country,
    count(*) FILTER (WHERE book_rating = 1) AS r1, count(*) FILTER (WHERE book_rating = 2) AS r2,
    count(*) FILTER (WHERE book_rating = 3) AS r3, count(*) FILTER (WHERE book_rating = 4) AS r4,
    count(*) FILTER (WHERE book_rating = 5) AS r5, count(*) FILTER (WHERE book_rating = 6) AS r6,
    count(*) FILTER (WHERE book_rating = 7) AS r7, count(*) FILTER (WHERE book_rating = 8) AS r8,
    count(*) FILTER (WHERE book_rating = 9) AS r9, count(*) FILTER (WHERE book_rating = 10) AS r10,
    count(*) FILTER (WHERE book_rating IS NULL OR book_rating NOT BETWEEN 1 AND 10) AS r_other,
    count(*) AS ratings
FROM mart_book_analytics GROUP BY country
