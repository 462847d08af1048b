-- Book dimension rows released in [1980, 2000).
SELECT * FROM dim_books WHERE release_year >= 1980 AND release_year < 2000
