"""Cleaning jobs: raw exports -> one clean row per key, stamped with the load time.

Each job is a pure DataFrame function; ``cleaning_run`` writes all three datasets and
reports their row counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookflow.config import as_of_year
from bookflow.functions.casts import flag_outside, lenient_int, null_invalid
from bookflow.functions.location import UNKNOWN, city_label, country_token, place_tokens, region_label
from bookflow.functions.text import clean_title, is_exact_digits, repair_encoding, space_initials
from bookflow.operators.dedupe import least_per_key
from bookflow.operators.joins import lookup_with_default

# Two characters that separate the pieces of a title that swallowed the next field.
SHIFT_DELIMITER = '";'

CLEAN_BOOKS_COLUMNS = ["isbn", "title", "author", "year", "publisher", "image_url_small",
                       "image_url_medium", "image_url_large", "ingested_at"]
CLEAN_USERS_COLUMNS = ["user_id", "location", "age", "age_anomaly", "city", "region", "country",
                       "ingested_at"]
CLEAN_RATINGS_COLUMNS = ["user_id", "isbn", "book_rating", "ingested_at"]


def country_lookup(countries: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(raw_name, clean_country)``: lower-cased canonical names map to themselves and
    lower-cased aliases to their country. One row per raw_name; an alias beats a
    canonical name, then the least value wins."""
    names = countries.select(
        F.lower("country_name").alias("raw_name"), F.lit(1).alias("_src"), F.col("country_name").alias("clean_country"))
    alias_rows = aliases.select(
        F.lower("alias").alias("raw_name"), F.lit(0).alias("_src"), F.col("country").alias("clean_country"))
    candidates = names.unionByName(alias_rows)
    return least_per_key(candidates, ["raw_name"], ["_src", "clean_country"]).select("raw_name", "clean_country")


def is_shifted(author: str = "author") -> F.Column:
    """A row is shifted when its author field holds exactly four ASCII digits (a year)."""
    return is_exact_digits(F.col(author), 4)


def repair_shifted_rows(df: DataFrame) -> DataFrame:
    """Move the fields of shifted rows back: the title holds ``title";author"``, and every
    later field slid one place left. Values are taken from the original row."""
    shifted = is_shifted()
    pieces = F.split(F.col("title"), SHIFT_DELIMITER, -1)
    moved = {
        "title": F.get(pieces, 0),
        "author": F.get(pieces, 1),
        "year": F.col("author"),
        "publisher": F.col("year"),
        "image_url_large": F.col("image_url_medium"),
    }
    return df.select(
        *[F.when(shifted, moved[c]).otherwise(F.col(c)).alias(c) if c in moved else F.col(c) for c in df.columns]
    )


def clean_books(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Repair shifted rows, fix titles and authors, validate the year, keep one row per raw
    ISBN (the least by output columns, NULLs last)."""
    year_now = as_of_year(as_of)
    fixed = repair_shifted_rows(raw)
    year = F.trim(F.col("year")).try_cast("int")
    cleaned = fixed.select(
        F.col("ISBN").alias("isbn"),
        clean_title(repair_encoding(F.col("title"))).alias("title"),
        space_initials(F.col("author")).alias("author"),
        null_invalid(year, lo=None, hi=year_now, sentinels=(0,)).alias("year"),
        "publisher", "image_url_small", "image_url_medium", "image_url_large",
        F.lit(as_of).alias("ingested_at"),
    )
    return least_per_key(cleaned, ["isbn"], CLEAN_BOOKS_COLUMNS[1:])


def clean_users(raw: DataFrame, lookup: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Parse age, keep one row per user_id (least by location, age), derive city, region
    and country from the location, and flag implausible ages."""
    parsed = raw.select("user_id", "location", lenient_int(F.col("age")).alias("age"))
    one = least_per_key(parsed, ["user_id"], ["location", "age"])
    tokens = F.col("tokens")
    with_country = lookup_with_default(one.withColumn("tokens", place_tokens(F.col("location"))), lookup, country_token(tokens),
                                       "raw_name", "clean_country", "country", UNKNOWN)
    return with_country.select(
        "user_id", "location", "age",
        flag_outside(F.col("age"), 5, 100).alias("age_anomaly"),
        city_label(tokens).alias("city"),
        region_label(tokens).alias("region"),
        "country",
        F.lit(as_of).alias("ingested_at"),
    )


def clean_ratings(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per exact raw (user_id, ISBN) pair, NULL equal to NULL, with the least
    rating of the pair (NULL only if all are NULL). Zeros and orphans stay.

    Pairs hardly ever repeat, so rows are dealt out before they are grouped: a task that reads a
    large file would otherwise hold nearly all of its pairs to combine very few. For the same reason
    pairs are sorted, which takes less than half the memory of a hash table of them all."""
    one = least_per_key(raw.repartition("user_id", "ISBN"), ["user_id", "ISBN"], ["book_rating"])
    return one.select("user_id", F.col("ISBN").alias("isbn"), "book_rating", F.lit(as_of).alias("ingested_at"))


def unmatched_locations(clean_users_df: DataFrame) -> DataFrame:
    """Last location tokens of readers whose country stayed ``Unknown``, with distinct readers
    per token, to show which spellings the country lookup lacks."""
    unknown = clean_users_df.where(F.col("country") == UNKNOWN)
    return unknown.groupBy(country_token(place_tokens(F.col("location"))).alias("token")).agg(F.count_distinct("user_id").alias("readers"))
