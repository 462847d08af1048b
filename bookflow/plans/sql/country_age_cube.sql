SELECT CAST(grouping(country, age_group) AS INTEGER) AS level, country, age_group,
    count(*) AS ratings, avg(book_rating) AS avg_rating
FROM mart_book_analytics
GROUP BY GROUPING SETS ((country, age_group), (country), (age_group), ())
