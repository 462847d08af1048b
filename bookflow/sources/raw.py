"""Readers for the raw exports and lookups, each under a fixed declared schema.

Readers bind columns by name to the declared schema, so a scan reads only the columns a
plan needs and later stages can rely on the declared types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BOOKS_RAW_SCHEMA = _schema(
    ("ISBN", StringType()), ("title", StringType()), ("author", StringType()),
    ("year", StringType()), ("publisher", StringType()), ("image_url_small", StringType()),
    ("image_url_medium", StringType()), ("image_url_large", StringType()),
)
USERS_RAW_SCHEMA = _schema(("user_id", LongType()), ("location", StringType()), ("age", StringType()))
RATINGS_RAW_SCHEMA = _schema(("user_id", LongType()), ("ISBN", StringType()), ("book_rating", IntegerType()))
RATING_UPDATES_SCHEMA = _schema(
    ("user_id", LongType()), ("ISBN", StringType()), ("book_rating", IntegerType()),
    ("op", StringType()), ("changed_at", TimestampType()), ("received_at", TimestampType()),
)
AUTHOR_ALIASES_SCHEMA = _schema(("raw_author", StringType()), ("canonical_author", StringType()))
COUNTRIES_SCHEMA = _schema(("country_name", StringType()))
COUNTRY_ALIASES_SCHEMA = _schema(("alias", StringType()), ("country", StringType()))

RAW_SCHEMAS: dict[str, StructType] = {
    "books_raw": BOOKS_RAW_SCHEMA,
    "users_raw": USERS_RAW_SCHEMA,
    "ratings_raw": RATINGS_RAW_SCHEMA,
    "rating_updates": RATING_UPDATES_SCHEMA,
    "author_aliases": AUTHOR_ALIASES_SCHEMA,
    "countries": COUNTRIES_SCHEMA,
    "country_aliases": COUNTRY_ALIASES_SCHEMA,
}


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table stored as ``<data_dir>/<name>.parquet`` under its declared schema.

    The schema is given to the reader, so no file footer is read to infer it; columns bind
    by name and a file whose column types differ from the declaration fails the read."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_location(data_dir, name))


# Marker for NULL in CSV files this library writes, so NULL and the empty string both
# survive a round trip.
CSV_NULL = "\\N"


def csv_scan(spark: SparkSession, path: str, schema: StructType, multiline: bool = True,
             null_value: str = "", line_sep: str | None = None) -> DataFrame:
    """Read an exported CSV with a header under a fixed schema.

    Fields bind by position, quotes are doubled inside quoted fields, and malformed
    numbers become NULL. ``multiline`` allows quoted newlines but makes each file one
    task; turn it off for large exports known to hold none. ``null_value`` is the text
    read as NULL: empty fields for the exports, ``CSV_NULL`` for files landed here. With a known
    ``line_sep``, other line breaks inside quoted values are kept as they are.
    """
    reader = spark.read.schema(schema)
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return (
        reader
        .option("nullValue", null_value)
        .option("header", True)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )


def seed_scan(spark: SparkSession, path: str, schema: StructType = AUTHOR_ALIASES_SCHEMA) -> DataFrame:
    """A small curated CSV (for example the author alias list) as a joinable table."""
    return csv_scan(spark, path, schema, multiline=False)


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of one run, as lazy DataFrames."""

    books: DataFrame
    users: DataFrame
    ratings: DataFrame
    rating_updates: DataFrame
    author_aliases: DataFrame
    countries: DataFrame
    country_aliases: DataFrame


def load_raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(
        books=read_table(spark, data_dir, "books_raw"),
        users=read_table(spark, data_dir, "users_raw"),
        ratings=read_table(spark, data_dir, "ratings_raw"),
        rating_updates=read_table(spark, data_dir, "rating_updates"),
        author_aliases=read_table(spark, data_dir, "author_aliases"),
        countries=read_table(spark, data_dir, "countries"),
        country_aliases=read_table(spark, data_dir, "country_aliases"),
    )
