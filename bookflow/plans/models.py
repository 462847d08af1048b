"""The star schema: staging, intermediate, dimension/fact and mart models.

Every model is a pure function of its upstream DataFrames, so a run composes one lazy
plan and Catalyst prunes and pushes filters across model boundaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookflow.config import as_of_year
from bookflow.functions.bands import (
    age_group,
    avg_rating_category,
    book_age_category,
    book_format,
    popularity_category,
    profile_complete,
    rating_sentiment,
)
from bookflow.functions.casts import null_invalid, round_half_up_mean, years_since
from bookflow.functions.text import compact_initials, trim_ascii_ws
from bookflow.operators.dedupe import least_per_key
from bookflow.operators.joins import canonicalize, enforce_references, join_null_safe, measured, spread_join

MIN_RELEASE_YEAR = 1300
MIN_AGE, MAX_AGE = 5, 100

DIM_BOOKS_COLUMNS = ["isbn", "title", "author", "publisher", "release_year", "years_since_release",
                     "book_age_category", "book_format", "book_poster", "ingested_at"]
DIM_USERS_COLUMNS = ["user_id", "age", "age_group", "country", "city", "region", "full_location",
                     "is_full_profile"]
FCT_RATINGS_COLUMNS = ["user_id", "isbn", "book_rating", "rating_sentiment", "ingested_at"]
MART_BOOK_ANALYTICS_COLUMNS = [
    "book_rating", "rating_sentiment", "isbn", "title", "author", "publisher", "release_year",
    "book_age_category", "book_format", "book_poster", "user_id", "age_group", "country", "city",
    "is_full_profile", "ingested_at",
]


# ---- staging ---------------------------------------------------------------------------

def stg_books(clean_books: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per trimmed ISBN with compact author initials, a plausible release year and
    the large cover as poster; the least row by the staged columns survives."""
    staged = clean_books.select(
        trim_ascii_ws(F.col("isbn")).alias("isbn"),
        "title",
        compact_initials(F.col("author")).alias("author"),
        "publisher",
        null_invalid(F.col("year"), MIN_RELEASE_YEAR, as_of_year(as_of)).cast("bigint").alias("release_year"),
        F.col("image_url_large").alias("book_poster"),
        "ingested_at",
    )
    return least_per_key(staged, ["isbn"], ["title", "author", "publisher", "release_year", "book_poster"])


def stg_users(clean_users: DataFrame) -> DataFrame:
    """Typed id, age only when plausible (5..100), location kept as full_location."""
    return clean_users.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        null_invalid(F.col("age"), MIN_AGE, MAX_AGE).cast("bigint").alias("age"),
        "country", "city", "region",
        F.col("location").alias("full_location"),
        "ingested_at",
    )


def stg_ratings(clean_ratings: DataFrame) -> DataFrame:
    """Typed columns and trimmed ISBN; nothing is dropped."""
    return clean_ratings.select(
        "user_id",
        trim_ascii_ws(F.col("isbn")).alias("isbn"),
        F.col("book_rating").cast("bigint").alias("book_rating"),
        "ingested_at",
    )


# ---- intermediate ----------------------------------------------------------------------

def int_books(stg: DataFrame, aliases: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Canonical author, years since release, book age band and format."""
    canon = canonicalize(stg, aliases, "author").distinct()
    years = years_since(F.col("release_year"), as_of_year(as_of))
    return canon.select(
        "isbn", "title", "author", "publisher", "release_year", "book_poster", "ingested_at",
        years.alias("years_since_release"),
        book_age_category(years).alias("book_age_category"),
        book_format(F.col("title")).alias("book_format"),
    )


def int_users(stg: DataFrame) -> DataFrame:
    """Age group and profile completeness."""
    return stg.select(
        "user_id", "age",
        age_group(F.col("age")).alias("age_group"),
        "country", "city", "region", "full_location",
        profile_complete(F.col("age"), F.col("country"), F.col("city")).alias("is_full_profile"),
        "ingested_at",
    )


def explicit_ratings(df: DataFrame, col: str = "book_rating") -> DataFrame:
    """Ratings 1 and up; 0 (read, not rated), negatives and NULL drop."""
    return df.where(F.col(col) > 0)


def int_ratings(stg: DataFrame, books: DataFrame, users: DataFrame) -> DataFrame:
    """Explicit ratings whose book and reader exist, with a sentiment band."""
    kept = enforce_references(explicit_ratings(stg), [(books, "isbn"), (users, "user_id")])
    return kept.select(
        "user_id", "isbn", "book_rating",
        rating_sentiment(F.col("book_rating")).alias("rating_sentiment"),
        F.lit("Explicit").alias("rating_type"),
        "ingested_at",
    )


# ---- dimensions and fact ---------------------------------------------------------------

def dim_books(int_b: DataFrame) -> DataFrame:
    return int_b.select(*DIM_BOOKS_COLUMNS)


def dim_users(int_u: DataFrame) -> DataFrame:
    return int_u.select(*DIM_USERS_COLUMNS)


def fct_ratings(int_r: DataFrame) -> DataFrame:
    return int_r.select(*FCT_RATINGS_COLUMNS)


# ---- marts -----------------------------------------------------------------------------

BOOK_ATTRIBUTES = ["title", "author", "publisher", "release_year", "book_age_category", "book_format", "book_poster"]


def with_readers(ratings: DataFrame, users: DataFrame, how: str = "inner", ordered: bool = False) -> DataFrame:
    """Ratings with the attributes of their readers that the wide marts show."""
    return spread_join(ratings, users.select("user_id", "age_group", "country", "city", "is_full_profile"), "user_id", how, ordered)


def _with_attributes(ratings: DataFrame, books: DataFrame, users: DataFrame, how: str, ordered: bool) -> DataFrame:
    """Books, whose texts are long, join last: rows are shuffled for the readers without them."""
    return spread_join(with_readers(ratings, users, how, ordered), books.select("isbn", *BOOK_ATTRIBUTES), "isbn", how, ordered)


def mart_book_analytics(fct: DataFrame, books: DataFrame, users: DataFrame) -> DataFrame:
    """Each fact row with its book and reader attributes (left joins keep every fact row)."""
    return _with_attributes(fct, books, users, "left", ordered=True).select(*MART_BOOK_ANALYTICS_COLUMNS)


def mart_from_staged_ratings(stg_r: DataFrame, books: DataFrame, users: DataFrame, ordered: bool = False) -> DataFrame:
    """``mart_book_analytics`` of the fact that ``stg_r`` and the same books and readers give.

    A join that looks up a rating's book also shows whether it exists, so the ratings are
    shuffled once per parent, not once to check it and again to read it. ``ordered`` suits rows that
    are stored, see ``spread_join``."""
    wide = _with_attributes(explicit_ratings(stg_r), books, users, "inner", ordered)
    return wide.withColumn("rating_sentiment", rating_sentiment(F.col("book_rating"))).select(*MART_BOOK_ANALYTICS_COLUMNS)


def mart_book_geography(stg_r: DataFrame, stg_b: DataFrame, int_u: DataFrame) -> DataFrame:
    """Every staged rating (zeros and NULLs included) with a known book and reader.

    Books join last, as in ``mart_book_analytics``."""
    b = stg_b.select("isbn", "title", "author")
    u = int_u.select("user_id", "country", "city", "age")
    rated = spread_join(stg_r.select("user_id", "isbn", "book_rating"), u, "user_id")
    return spread_join(rated, b, "isbn").select("title", "author", "country", "city", "book_rating", "age")


def mart_top_authors(stg_r: DataFrame, stg_b: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Leaderboard of staged authors over explicit ratings of known books (readers need not
    exist): count, mean rounded half up to 2 decimals, distinct books; authors with at
    least ``min_ratings`` ratings, best mean first.

    Ratings are summed per book before the join, so a best-seller is one row there."""
    per_book = explicit_ratings(stg_r).groupBy("isbn").agg(F.count(F.lit(1)).alias("_n"), F.sum("book_rating").alias("_s"))
    grouped = per_book.join(stg_b.select("isbn", "author"), "isbn").groupBy("author").agg(
        F.sum("_n").alias("total_ratings"),
        F.sum("_s").alias("_sum"),
        F.count(F.lit(1)).alias("unique_books_count"),
    )
    return (
        grouped.where(F.col("total_ratings") >= min_ratings)
        .select("author", "total_ratings",
                round_half_up_mean(F.col("_sum"), F.col("total_ratings")).alias("avg_rating"),
                "unique_books_count")
        .orderBy(F.col("avg_rating").desc(), F.col("author").asc_nulls_last())
    )


def mart_final_book_analytics(wide: DataFrame) -> DataFrame:
    """The wide table plus per-book, per-book-and-country, per-author and per-country rating
    statistics and popularity and quality bands.

    One aggregation of the wide rows by (isbn, country, author) feeds all four statistics:
    the per-book, per-author and per-country figures are re-aggregated from that much
    smaller table, assembled per (isbn, country, author) key, and joined back to the rows
    once. Windows would instead shuffle the whole table once per key and send every row of
    a dominant key (a country holding most readers, a best-selling author) to one task;
    the aggregation combines on the map side, and the single many-to-one join back can be
    split by adaptive execution when a key is skewed.
    """
    base = wide.select(
        "user_id", "isbn", "book_rating", "rating_sentiment", "ingested_at", "title", "author",
        "publisher", "release_year", "book_age_category", "book_format", "book_poster", "age_group",
        "country", "city", "is_full_profile",
    )
    keys = ["isbn", "country", "author"]
    cell = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("book_rating").alias("s"))

    def stats(group: list[str], count_name: str, avg_name: str, rows: DataFrame = cell) -> DataFrame:
        agg = rows.groupBy(*group).agg(F.sum("n").alias("_n"), F.sum("s").alias("_s"))
        return agg.select(*group, F.col("_n").alias(count_name), (F.col("_s") / F.col("_n")).alias(avg_name))

    by_book_country = stats(["isbn", "country"], "ratings_count_country", "avg_rating_country",
                            cell.where(F.col("country").isNotNull()))
    by_book = stats(["isbn"], "ratings_count_global", "avg_rating_global")
    by_author = stats(["author"], "author_total_ratings", "author_avg_rating")
    by_country = stats(["country"], "country_total_ratings", "country_avg_rating")

    per_key = cell.select(*keys)
    per_key = per_key.join(by_book_country, ["isbn", "country"], "left")
    per_key = join_null_safe(per_key, by_book, ["isbn"])
    per_key = join_null_safe(per_key, by_author, ["author"])
    per_key = join_null_safe(per_key, by_country, ["country"])

    return _final_columns(join_null_safe(base, per_key, keys))


def _final_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "user_id", "isbn", "book_rating", "rating_sentiment", "ingested_at", "title", "author",
        "publisher", "release_year", "book_age_category", "book_format", "book_poster", "age_group",
        "country", "city", "is_full_profile",
        "ratings_count_country", "avg_rating_country", "ratings_count_global", "avg_rating_global",
        popularity_category(F.col("ratings_count_global")).alias("popularity_category"),
        avg_rating_category(F.col("avg_rating_global")).alias("avg_rating_category"),
        "author_avg_rating", "author_total_ratings", "country_avg_rating", "country_total_ratings",
    )


def rated_books(rated: DataFrame, books: DataFrame) -> DataFrame:
    """Books with ratings: their attributes, count ``_n`` and sum ``_s`` of their ratings, ``_cells`` with the
    same per reader country, and ``_copies``, the rows that the book has. ``rated`` holds ratings with their readers."""
    cells = rated.groupBy("isbn", "country").agg(F.count(F.lit(1)).alias("n"), F.sum("book_rating").alias("s"))
    sums = cells.groupBy("isbn").agg(F.sum("n").alias("_n"), F.sum("s").alias("_s"),
                                     F.collect_list(F.struct("country", "n", "s")).alias("_cells"))
    rows = books.select("isbn", *BOOK_ATTRIBUTES).join(sums, "isbn")
    return rows.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("isbn")))


def mart_final_from_rated(rated: DataFrame, books: DataFrame) -> DataFrame:
    """``mart_final_book_analytics`` of ratings with their readers and of their books, see ``rated_books``.

    The statistics of a book, of its author and of its readers' countries, which are few, come to a
    rating with the book's texts. So ratings are shuffled for their books once, without these texts.
    ``books`` is read three times."""
    # A book with several canonical authors has a row for each, and so have its ratings.
    by_author = books.groupBy("author").agg(F.sum("_n").alias("author_total_ratings"), F.sum("_s").alias("_author_sum"))
    by_country = (books.select(F.inline("_cells")).groupBy("country")
                  .agg(F.sum("n").alias("country_total_ratings"), (F.sum("s") / F.sum("n")).alias("country_avg_rating")))
    placed = F.filter("_cells", lambda c: c["country"].isNotNull())
    parents = join_null_safe(books, by_author, ["author"]).select(
        "isbn", *BOOK_ATTRIBUTES, "author_total_ratings", (F.col("_author_sum") / F.col("author_total_ratings")).alias("author_avg_rating"),
        (F.col("_n") * F.col("_copies")).alias("ratings_count_global"), (F.col("_s") / F.col("_n")).alias("avg_rating_global"),
        F.map_from_entries(F.transform(placed, lambda c: F.struct(c["country"], F.struct(
            (c["n"] * F.col("_copies")).alias("n"), (c["s"] / c["n"]).alias("mean"))))).alias("_countries"))
    here = F.col("_countries")[F.col("country")]
    rows = spread_join(rated, parents, "isbn", ordered=True).withColumns({
        "rating_sentiment": rating_sentiment(F.col("book_rating")),
        "ratings_count_country": here["n"], "avg_rating_country": here["mean"]}).drop("_countries")
    return _final_columns(join_null_safe(rows, measured(by_country), ["country"]))
