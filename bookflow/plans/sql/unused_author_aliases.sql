SELECT DISTINCT raw_author, canonical_author FROM author_aliases
WHERE raw_author NOT IN (SELECT author FROM stg_books WHERE author IS NOT NULL)
