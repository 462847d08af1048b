SELECT * FROM mart_final_book_analytics
