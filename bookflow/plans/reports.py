"""Reports over the marts: rankings, breakdowns, distributions and catalogue audits.

All are grouped aggregations. Per-group rankings use ``row_number() <= k`` over a window,
which Spark plans with a partial group limit before the shuffle, so a country holding most
rows ships only its top ``k`` candidates per task. Shares divide by group totals taken over
already aggregated rows, whose number is bounded by the value domain (ratings, bands).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookflow.functions.bands import avg_rating_category, popularity_category
from bookflow.functions.text import collapse_ws, trim_ascii_ws
from bookflow.operators.joins import attach_group_stats, join_null_safe, spread_join


def _n() -> Column:
    return F.count(F.lit(1))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each group (``rank`` column, INT)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _book_ranking(wide: DataFrame, group: list[str], min_ratings: int) -> DataFrame:
    return (
        wide.groupBy(*group, "isbn")
        .agg(_n().alias("ratings"), F.avg("book_rating").alias("avg_rating"),
             F.min("title").alias("title"), F.min("author").alias("author"))
        .where(F.col("ratings") >= min_ratings)
    )


def _book_order() -> list[Column]:
    return [F.col("avg_rating").desc(), F.col("ratings").desc(), F.col("isbn").asc()]


def top_rated_books(wide: DataFrame, k: int = 10, min_ratings: int = 10) -> DataFrame:
    """Best books by mean explicit rating, then count, then ISBN; books with enough ratings."""
    best = _book_ranking(wide, [], min_ratings).orderBy(*_book_order()).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*_book_order())))
    return ranked.select("rank", "isbn", "title", "author", "ratings", "avg_rating")


def top_books_by_country(wide: DataFrame, k: int = 10, min_ratings: int = 10) -> DataFrame:
    """The same ranking within each reader country (NULL country is one group)."""
    ranked = top_k_per_group(_book_ranking(wide, ["country"], min_ratings), ["country"], _book_order(), k)
    return ranked.select("country", "rank", "isbn", "title", "ratings", "avg_rating")


def top_books_by_age_group(wide: DataFrame, k: int = 5, min_ratings: int = 10) -> DataFrame:
    """The same ranking within each reader age group."""
    ranked = top_k_per_group(_book_ranking(wide, ["age_group"], min_ratings), ["age_group"], _book_order(), k)
    return ranked.select("age_group", "rank", "isbn", "ratings", "avg_rating")


def author_leaders_by_country(wide: DataFrame, k: int = 5, min_ratings: int = 10) -> DataFrame:
    """Top canonical authors by mean rating within each reader country."""
    grouped = (
        wide.groupBy("country", "author")
        .agg(_n().alias("ratings"), F.avg("book_rating").alias("avg_rating"))
        .where(F.col("ratings") >= min_ratings)
    )
    order = [F.col("avg_rating").desc(), F.col("ratings").desc(), F.col("author").asc_nulls_last()]
    return top_k_per_group(grouped, ["country"], order, k).select("country", "rank", "author", "ratings", "avg_rating")


def top_cities_by_country(wide: DataFrame, k: int = 10) -> DataFrame:
    """Cities with the most explicit ratings within each country."""
    grouped = wide.groupBy("country", "city").agg(_n().alias("ratings"), F.count_distinct("user_id").alias("readers"))
    order = [F.col("ratings").desc(), F.col("city").asc_nulls_last()]
    return top_k_per_group(grouped, ["country"], order, k).select("country", "rank", "city", "ratings", "readers")


def _breakdown(wide: DataFrame, key: str, distinct_col: str, distinct_name: str) -> DataFrame:
    return wide.groupBy(key).agg(
        _n().alias("ratings"), F.count_distinct(distinct_col).alias(distinct_name),
        F.avg("book_rating").alias("avg_rating"))


def ratings_by_country(wide: DataFrame) -> DataFrame:
    return _breakdown(wide, "country", "user_id", "readers")


def ratings_by_age_group(wide: DataFrame) -> DataFrame:
    return _breakdown(wide, "age_group", "user_id", "readers")


def ratings_by_book_age(wide: DataFrame) -> DataFrame:
    return _breakdown(wide, "book_age_category", "isbn", "books")


def ratings_by_book_format(wide: DataFrame) -> DataFrame:
    return _breakdown(wide, "book_format", "isbn", "books")


def user_activity(wide: DataFrame) -> DataFrame:
    """Per reader: ratings, mean, extremes and distinct (non-NULL) authors read."""
    return wide.groupBy("user_id").agg(
        _n().alias("ratings"), F.avg("book_rating").alias("avg_rating"),
        F.min("book_rating").alias("min_rating"), F.max("book_rating").alias("max_rating"),
        F.count_distinct("author").alias("distinct_authors"))


def _with_share(counts: DataFrame, group: list[str], count_col: str, share: str = "share") -> DataFrame:
    w = Window.partitionBy(*group)
    return counts.withColumn(share, F.col(count_col) / F.sum(count_col).over(w))


def rating_distribution(wide: DataFrame) -> DataFrame:
    """Count and share of each rating value overall."""
    counts = wide.groupBy("book_rating").agg(_n().alias("ratings"))
    return _with_share(counts, [], "ratings")


def rating_distribution_by_country(wide: DataFrame) -> DataFrame:
    counts = wide.groupBy("country", "book_rating").agg(_n().alias("ratings"))
    return _with_share(counts, ["country"], "ratings")


def sentiment_by_country(wide: DataFrame) -> DataFrame:
    counts = wide.groupBy("country", "rating_sentiment").agg(_n().alias("ratings"))
    return _with_share(counts, ["country"], "ratings")


def rating_pivot_by_country(wide: DataFrame, values=range(1, 11)) -> DataFrame:
    """One row per country with a count column per rating value, in one pass."""
    r = F.col("book_rating")
    known = F.lit(False)
    cols = []
    for v in values:
        cols.append(F.count_if(r == v).alias(f"r{v}"))
        known = known | F.coalesce(r == v, F.lit(False))
    cols.append(F.count_if(~known).alias("r_other"))
    return wide.groupBy("country").agg(*cols, _n().alias("ratings"))


def release_decade_summary(dim_b: DataFrame, wide: DataFrame) -> DataFrame:
    """Books and explicit ratings per release decade (NULL years one group)."""
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("bigint")
    books = dim_b.groupBy(decade.alias("decade")).agg(_n().alias("books"))
    rated = wide.groupBy(decade.alias("decade")).agg(_n().alias("ratings"), F.avg("book_rating").alias("avg_rating"))
    out = join_null_safe(books, rated, ["decade"], "left")
    return out.select("decade", "books", F.coalesce("ratings", F.lit(0)).alias("ratings"), "avg_rating")


def publisher_stats(dim_b: DataFrame, wide: DataFrame) -> DataFrame:
    """Per publisher: catalogue size, ratings, mean rating and distinct readers."""
    books = dim_b.groupBy("publisher").agg(_n().alias("books"))
    rated = wide.groupBy("publisher").agg(
        _n().alias("ratings"), F.avg("book_rating").alias("avg_rating"), F.count_distinct("user_id").alias("readers"))
    out = join_null_safe(books, rated, ["publisher"], "left")
    return out.select("publisher", "books", F.coalesce("ratings", F.lit(0)).alias("ratings"), "avg_rating",
                      F.coalesce("readers", F.lit(0)).alias("readers"))


def profile_completeness_by_country(dim_u: DataFrame) -> DataFrame:
    return dim_u.groupBy("country").agg(
        _n().alias("readers"), F.count_if(F.col("is_full_profile")).alias("full_profiles")
    ).withColumn("share", F.col("full_profiles") / F.col("readers"))


def popularity_quality_matrix(wide: DataFrame) -> DataFrame:
    """Books per (popularity band, quality band). A book's bands depend only on its global
    count and mean, so the bands are computed once per book."""
    per_book = wide.groupBy("isbn").agg(_n().alias("n"), F.avg("book_rating").alias("a"))
    banded = per_book.select(
        "isbn", popularity_category(F.col("n")).alias("popularity_category"),
        avg_rating_category(F.col("a")).alias("avg_rating_category"))
    return banded.groupBy("popularity_category", "avg_rating_category").agg(F.count_distinct("isbn").alias("books"))


def implicit_share_by_country(geo: DataFrame) -> DataFrame:
    return geo.groupBy("country").agg(
        _n().alias("ratings"), F.count_if(F.col("book_rating") == 0).alias("implicit")
    ).withColumn("share", F.col("implicit") / F.col("ratings"))


def user_rating_bias(wide: DataFrame) -> DataFrame:
    """Per reader: mean of (rating - the book's mean rating)."""
    rows = attach_group_stats(wide.select("user_id", "isbn", "book_rating"), ["isbn"],
                              [F.avg("book_rating").alias("_book_mean")])
    return rows.groupBy("user_id").agg(
        _n().alias("ratings"), F.avg("book_rating").alias("avg_rating"),
        F.avg(F.col("book_rating") - F.col("_book_mean")).alias("bias"))


def author_rating_spread(wide: DataFrame) -> DataFrame:
    """Per author: count, mean, population spread, extremes and exact median.

    The exact median keeps a value -> count map per group, which stays small because
    ratings take few distinct values, and merges partially before the shuffle."""
    return wide.groupBy("author").agg(
        _n().alias("ratings"), F.avg("book_rating").alias("avg_rating"),
        F.stddev_pop("book_rating").alias("stddev"),
        F.min("book_rating").alias("min_rating"), F.max("book_rating").alias("max_rating"),
        F.median("book_rating").alias("median"))


def country_age_cube(wide: DataFrame) -> DataFrame:
    """Counts and means per (country, age group), per country, per age group and overall."""
    return wide.cube("country", "age_group").agg(
        F.grouping_id().cast("int").alias("level"), _n().alias("ratings"), F.avg("book_rating").alias("avg_rating")
    ).select("level", "country", "age_group", "ratings", "avg_rating")


def orphan_ratings(stg_r: DataFrame, int_b: DataFrame, int_u: DataFrame) -> DataFrame:
    """Staged ratings counted by whether their book and reader exist."""
    books = int_b.select("isbn").distinct().withColumn("_bk", F.lit(True))
    users = int_u.select("user_id").distinct().withColumn("_uk", F.lit(True))
    flagged = spread_join(spread_join(stg_r, books, "isbn", "left"), users, "user_id", "left")
    return flagged.groupBy(
        F.coalesce("_bk", F.lit(False)).alias("book_known"), F.coalesce("_uk", F.lit(False)).alias("user_known")
    ).agg(_n().alias("ratings"), F.count_if(F.col("book_rating") > 0).alias("explicit_ratings"))


def _digit(isbn: Column, i: int) -> Column:
    return F.substring(isbn, i + 1, 1).try_cast("int")


def isbn_class(isbn: Column) -> Column:
    """``isbn10``/``isbn13`` when the text is a well-formed ISBN with a valid check digit,
    else ``invalid``; hyphens are not removed."""
    s10 = None
    for i in range(9):
        term = _digit(isbn, i) * (10 - i)
        s10 = term if s10 is None else s10 + term
    last = F.substring(isbn, 10, 1)
    s10 = s10 + F.when(F.upper(last) == "X", F.lit(10)).otherwise(last.try_cast("int"))
    s13 = None
    for i in range(13):
        term = _digit(isbn, i) * (1 if i % 2 == 0 else 3)
        s13 = term if s13 is None else s13 + term
    is10 = isbn.rlike("^[0-9]{9}[0-9Xx]$") & (F.length(isbn) == 10)
    is13 = isbn.rlike("^97[89][0-9]{10}$") & (F.length(isbn) == 13)
    return (
        F.when(is10 & (F.pmod(s10, F.lit(11)) == 0), F.lit("isbn10"))
        .when(is13 & (F.pmod(s13, F.lit(10)) == 0), F.lit("isbn13"))
        .otherwise(F.lit("invalid"))
    )


def isbn_validity_report(stg_b: DataFrame, stg_r: DataFrame) -> DataFrame:
    books = stg_b.select(F.lit("books").alias("source"), isbn_class(F.col("isbn")).alias("isbn_class"))
    ratings = stg_r.select(F.lit("ratings").alias("source"), isbn_class(F.col("isbn")).alias("isbn_class"))
    return books.unionByName(ratings).groupBy("source", "isbn_class").agg(_n().alias("rows"))


def conflicting_duplicate_ratings(ratings_raw: DataFrame) -> DataFrame:
    """Reader-book pairs (ISBN trimmed) whose raw rows hold two or more distinct ratings."""
    grouped = ratings_raw.groupBy("user_id", trim_ascii_ws(F.col("ISBN")).alias("isbn")).agg(
        _n().alias("rows"), F.min("book_rating").alias("min_rating"), F.max("book_rating").alias("max_rating"))
    return grouped.where(F.col("min_rating") != F.col("max_rating"))


def name_key(name: Column) -> Column:
    """A name's letters in lower case."""
    return F.regexp_replace(F.lower(name), "[^\\p{L}]", "")


def title_key(title: Column) -> Column:
    """A title in lower case with single spaces."""
    return F.trim(collapse_ws(F.lower(title)))


def author_variant_groups(stg_b: DataFrame) -> DataFrame:
    """Author spellings that differ only in case, spacing or punctuation, grouped by a key of
    their lower-cased letters. Spellings are deduplicated before they are gathered."""
    keyed = stg_b.where(F.col("author").isNotNull()).select(
        name_key(F.col("author")).alias("name_key"), "author")
    spellings = keyed.groupBy("name_key", "author").agg(_n().alias("_rows"))
    grouped = spellings.groupBy("name_key").agg(
        F.sort_array(F.collect_list("author")).alias("variants"), F.sum("_rows").alias("books"))
    return grouped.where(F.size("variants") >= 2)


def duplicate_works(int_b: DataFrame) -> DataFrame:
    """Works listed under several ISBNs: same normalised title and same author."""
    keyed = int_b.where(F.col("title").isNotNull() & F.col("author").isNotNull()).select(
        title_key(F.col("title")).alias("title_key"), "author", "isbn")
    pairs = keyed.distinct()
    grouped = pairs.groupBy("title_key", "author").agg(F.sort_array(F.collect_list("isbn")).alias("isbns"))
    return grouped.withColumn("books", F.size("isbns").cast("bigint")).where(F.col("books") >= 2)


def unused_author_aliases(aliases: DataFrame, stg_b: DataFrame) -> DataFrame:
    """Alias rows whose raw spelling matches no staged author, so they never fire."""
    authors = stg_b.select(F.col("author").alias("raw_author")).where(F.col("raw_author").isNotNull()).distinct()
    return aliases.select("raw_author", "canonical_author").distinct().join(authors, "raw_author", "left_anti")
