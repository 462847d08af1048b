SELECT * FROM clean_ratings
