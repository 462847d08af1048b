SELECT * FROM clean_books ORDER BY isbn ASC NULLS FIRST LIMIT 5
