SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE contains(title, '";')) AS delimiter_rows,
    count(*) FILTER (WHERE length(author) = 4 AND regexp_full_match(author, '[0-9]{4}')) AS shifted_rows,
    count(*) FILTER (WHERE contains(title, '";') AND length(author) = 4 AND regexp_full_match(author, '[0-9]{4}')) AS shifted_with_delimiter
FROM books_raw
