"""Audits of the raw exports and the change feed: single-pass counts a data team reads
before trusting a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookflow.functions.text import is_exact_digits, trim_ascii_ws
from bookflow.plans.cleaning import SHIFT_DELIMITER

DAY_MICROS = 86_400 * 1_000_000


def shifted_row_audit(books_raw: DataFrame) -> DataFrame:
    """Raw book rows that look shifted, by the delimiter test and the four-digit author test."""
    delim = F.coalesce(F.col("title").contains(SHIFT_DELIMITER), F.lit(False))
    four = is_exact_digits(F.col("author"), 4)
    return books_raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(delim).alias("delimiter_rows"),
        F.count_if(four).alias("shifted_rows"),
        F.count_if(delim & four).alias("shifted_with_delimiter"),
    )


def _key_audit(df: DataFrame, dataset: str, other_keys: list[str], key: str, trimmed: Column) -> DataFrame:
    """Rows, distinct keys and distinct trimmed keys of one dataset; NULL is one value.

    Rows with the same trimmed key are sorted next to each other and changes of value counted, so a
    task needs the memory of one sort, which spills, and not a hash table of all the keys that it reads.
    """
    group = [*other_keys, "_trimmed"]
    in_order = Window.partitionBy(*group).orderBy("_raw")
    first = F.row_number().over(in_order) == 1
    keyed = df.select(*other_keys, F.col(key).alias("_raw"), trimmed.alias("_trimmed")).select(
        first.alias("_first"), (first | ~F.col("_raw").eqNullSafe(F.lag("_raw").over(in_order))).alias("_new"))
    return keyed.agg(
        F.lit(dataset).alias("dataset"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_new").alias("raw_keys"),
        F.count_if("_first").alias("trimmed_keys"),
    ).withColumn("removed", F.col("rows") - F.col("raw_keys"))


def duplicate_audit(books_raw: DataFrame, users_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    """Rows, distinct raw keys and distinct trimmed keys per dataset, showing what each
    deduplication removes."""
    trimmed = trim_ascii_ws(F.col("ISBN"))
    return (
        _key_audit(books_raw, "books", [], "ISBN", trimmed)
        .unionByName(_key_audit(users_raw, "users", [], "user_id", F.col("user_id")))
        .unionByName(_key_audit(ratings_raw, "ratings", ["user_id"], "ISBN", trimmed))
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count of every column, in one pass, as (table_name, column_name, null_count)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counts.unpivot([], df.columns, "column_name", "null_count")
    return stacked.select(F.lit(table_name).alias("table_name"), "column_name", "null_count")


def raw_null_profile(books_raw: DataFrame, users_raw: DataFrame, ratings_raw: DataFrame) -> DataFrame:
    return (
        null_profile(books_raw, "books_raw")
        .unionByName(null_profile(users_raw, "users_raw"))
        .unionByName(null_profile(ratings_raw, "ratings_raw"))
    )


def preview(df: DataFrame, n: int, *order) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def books_preview(clean_books_df: DataFrame, n: int = 5) -> DataFrame:
    return preview(clean_books_df, n, F.col("isbn").asc_nulls_first())


def late_update_report(updates: DataFrame) -> DataFrame:
    """Per UTC arrival day: changes received, those more than a day late, the worst delay."""
    delay = F.unix_micros("received_at") - F.unix_micros("changed_at")
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / DAY_MICROS).cast("int"))
    return updates.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(delay > DAY_MICROS).alias("late"),
        (F.max(delay) / F.lit(1e6)).alias("max_delay_seconds"),
    )


def author_near_matches(stg_books: DataFrame) -> DataFrame:
    """Pairs of author names one letter apart, with a spelling and the number of books of each.

    Names are compared in lower case by their letters alone. Two names are one letter apart if
    leaving a letter out of the longer one gives the other, or leaving out the letter at the
    same place gives the same rest. So each name is indexed by its rests, and only names that
    meet there are paired: the work grows with the names and the pairs found.
    """
    names = (stg_books.select("author", F.regexp_replace(F.lower("author"), r"[^\p{L}]", "").alias("name_key")).where("name_key <> ''")
             .groupBy("name_key").agg(F.min("author").alias("author"), F.count(F.lit(1)).alias("books")))
    letter = F.substring("name_key", F.col("at") + 1, F.lit(1))
    rest = F.concat(F.substring("name_key", F.lit(1), F.col("at")), F.substring("name_key", F.col("at") + 2, F.length("name_key")))
    rests = (names.select("name_key", F.explode(F.sequence(F.lit(0), F.length("name_key") - 1)).alias("at"))
             .select("name_key", "at", rest.alias("rest"),
                     # Leaving out any letter of a run gives the same rest; the first stands for all.
                     ((F.col("at") == 0) | (letter != F.substring("name_key", F.col("at"), F.lit(1)))).alias("first")))
    other = rests.select(F.col("name_key").alias("other"), "at", "rest")
    replaced = rests.join(other, ["rest", "at"]).where("name_key < other").select("name_key", "other")
    shorter = names.select(F.col("name_key").alias("other"))
    longer = rests.where("first").join(shorter, F.col("rest") == F.col("other")).select("name_key", "other")
    pairs = replaced.unionByName(longer).select(F.least("name_key", "other").alias("key_a"), F.greatest("name_key", "other").alias("key_b"))
    for side in ("a", "b"):
        pairs = pairs.join(names.select(F.col("name_key").alias(f"key_{side}"), F.col("author").alias(f"author_{side}"),
                                        F.col("books").alias(f"books_{side}")), f"key_{side}")
    return pairs.select("key_a", "key_b", "author_a", "author_b", "books_a", "books_b")
