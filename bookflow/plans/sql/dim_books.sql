SELECT isbn, title, author, publisher, release_year, years_since_release, book_age_category,
    book_format, book_poster, ingested_at
FROM int_books
