"""End-to-end runs: clean, load, build models with checks, and publish stored tables.

Every run replaces its outputs in full from the raw tables, and every step is a
deterministic function of its inputs, so a run restarted after a stop at any point ends
with the same stored outputs as an uninterrupted run. Failures propagate: a failed step
raises instead of reporting success.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from bookflow.config import as_of_year, checkpoint_root, resolve_as_of, table_path
from bookflow.functions.bands import AGE_GROUP_LABELS, BOOK_AGE_LABELS, SENTIMENT_LABELS
from bookflow.operators import quality as q
from bookflow.plans import cleaning
from bookflow.plans.build import MODEL_INPUTS, MODEL_NAMES, ModelSet
from bookflow.sources.raw import RawTables, csv_scan, load_raw
from bookflow.sources.sinks import (
    RangePartitioning,
    export_csv,
    land_if_empty,
    latest_version,
    materialize,
    parquet_sink,
    read_latest,
    read_range,
    retire_table,
    save_table,
    write_table,
)

log = logging.getLogger("bookflow")

# Layouts of the loaded cleaned tables and of the published dimensions.
BOOKS_TABLE_LAYOUT = RangePartitioning("year", 1800, 2030, 10)
USERS_TABLE_LAYOUT = RangePartitioning("age", 0, 100, 10)
DIM_BOOKS_LAYOUT = RangePartitioning("release_year", 1300, 2030, 10)
DIM_USERS_LAYOUT = RangePartitioning("age", 5, 100, 1)

VIEW_MODELS = ("stg_books", "stg_users", "stg_ratings", "int_books", "int_users", "int_ratings")
# Views that group or join their inputs; a build computes them once for its checks and later models.
KEPT_VIEWS = ("stg_books", "int_books", "int_ratings")


def catalogue_checks(as_of: dt.datetime) -> list[q.Check]:
    """The 31 declared checks of the models (severity ``warn`` where declared, else ``error``)."""
    y = as_of_year(as_of)
    col = F.col
    return [
        q.expression("stg_books", "release_year", lambda: col("release_year").between(1300, y), q.WARN),
        q.not_null("stg_books", "isbn"),
        q.unique("stg_books", "isbn", q.WARN),
        q.expression("stg_users", "user_id", lambda: col("user_id").isNotNull()),
        q.expression("stg_users", "age", lambda: col("age").between(5, 100), q.WARN),
        q.not_null("stg_users", "user_id"),
        q.unique("stg_users", "user_id"),
        q.expression("stg_ratings", "book_rating", lambda: col("book_rating").between(0, 10), q.WARN),
        q.not_null("stg_ratings", "book_rating"),
        q.not_null("stg_ratings", "user_id"),
        q.relationship("stg_ratings", "user_id", "stg_users", severity=q.WARN),
        q.expression("int_books", "years_since_release",
                     lambda: (col("years_since_release") >= 0) | col("years_since_release").isNull()),
        q.not_null("int_books", "isbn"),
        q.unique("int_books", "isbn"),
        q.accepted_values("int_books", "book_age_category", BOOK_AGE_LABELS),
        q.not_null("int_users", "user_id"),
        q.unique("int_users", "user_id"),
        q.accepted_values("int_users", "age_group", AGE_GROUP_LABELS),
        q.expression("int_ratings", "book_rating", lambda: col("book_rating").between(1, 10)),
        q.relationship("int_ratings", "isbn", "int_books"),
        q.accepted_values("int_ratings", "rating_sentiment", SENTIMENT_LABELS),
        q.not_null("dim_books", "isbn"),
        q.unique("dim_books", "isbn"),
        q.not_null("dim_users", "user_id"),
        q.unique("dim_users", "user_id"),
        q.not_null("fct_ratings", "book_rating"),
        q.relationship("fct_ratings", "isbn", "dim_books"),
        q.relationship("fct_ratings", "user_id", "dim_users"),
        q.not_null("mart_book_analytics", "isbn"),
        q.not_null("mart_book_analytics", "user_id"),
        q.not_null("mart_book_analytics", "book_rating"),
    ]


def quality_report(models: ModelSet) -> DataFrame:
    """Results of the declared checks on fully built models."""
    checks = catalogue_checks(models.as_of)
    needed = {c.model for c in checks} | {c.parent for c in checks if c.parent}
    return q.run_checks({m: models.model(m) for m in needed}, checks)


# ---- cleaning run ----------------------------------------------------------------------

CLEANING_RUN_SCHEMA = StructType([
    StructField("dataset", StringType()), StructField("rows_read", LongType()),
    StructField("rows_written", LongType()), StructField("duplicates_dropped", LongType()),
    StructField("shifted_rows", LongType()),
])


def store_cleaned(spark: SparkSession, name: str, raw: DataFrame, clean: Callable[[DataFrame], DataFrame],
                  out_dir: str, shifted: bool = False) -> tuple[int, int, int]:
    """Clean ``raw`` with ``clean`` and replace ``<out_dir>/<name>`` with the result, logging
    per-column NULL counts and the rows dropped as duplicates.

    All counts are taken from the raw table and from the stored output, so tasks that run
    again after a lost executor count once. Returns (rows read, rows written, shifted rows).
    """
    n_shifted = F.count_if(cleaning.is_shifted()) if shifted else F.lit(0)
    read, n_shifted = raw.agg(F.count(F.lit(1)), n_shifted).first()
    stored = spark.read.parquet(parquet_sink(clean(raw), f"{out_dir.rstrip('/')}/{name}"))
    got_out = stored.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in stored.columns]).first()
    written = got_out["_rows"]
    nulls = {c: got_out[c] for c in stored.columns}
    log.info("cleaned %s: read %d, wrote %d, dropped %d duplicates; NULLs per column %s",
             name, read, written, read - written, nulls)
    return read, written, n_shifted


def cleaning_run(spark: SparkSession, raw: RawTables, out_dir: str, as_of: dt.datetime) -> DataFrame:
    """Clean books, users and ratings in turn, replacing ``<out_dir>/{books,users,ratings}``,
    and report rows read, written and dropped per dataset."""
    rows = []
    for name, source, clean in cleaning_steps(raw, as_of):
        read, written, shifted = store_cleaned(spark, name, source, clean, out_dir, shifted=(name == "books"))
        rows.append((name, read, written, read - written, shifted))
    return spark.createDataFrame(rows, CLEANING_RUN_SCHEMA)


def cleaning_steps(raw: RawTables, as_of: dt.datetime) -> list[tuple[str, DataFrame, Callable[[DataFrame], DataFrame]]]:
    """(dataset, raw table, cleaning function) for books, users and ratings."""
    lookup = cleaning.country_lookup(raw.countries, raw.country_aliases)
    return [
        ("books", raw.books, lambda df: cleaning.clean_books(df, as_of)),
        ("users", raw.users, lambda df: cleaning.clean_users(df, lookup, as_of)),
        ("ratings", raw.ratings, lambda df: cleaning.clean_ratings(df, as_of)),
    ]


def read_cleaned(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    return {name: read_latest(spark, f"{out_dir.rstrip('/')}/{name}") for name in ("books", "users", "ratings")}


# ---- load ------------------------------------------------------------------------------

def widen_integers(df: DataFrame) -> DataFrame:
    """Every integer column as BIGINT, column order and names kept."""
    return df.select(*[
        F.col(f.name).cast("bigint").alias(f.name) if f.dataType.typeName() in ("integer", "short", "byte")
        else F.col(f.name) for f in df.schema.fields])


LOAD_SCHEMAS = {
    "books": "isbn string, title string, author string, year bigint, publisher string, image_url_small string, "
             "image_url_medium string, image_url_large string, ingested_at timestamp",
    "users": "user_id bigint, location string, age bigint, age_anomaly bigint, city string, region string, "
             "country string, ingested_at timestamp",
    "ratings": "user_id bigint, isbn string, book_rating bigint, ingested_at timestamp",
}


def load_cleaned_tables(spark: SparkSession, out_dir: str, prefix: str = "") -> DataFrame:
    """Replace tables ``books``, ``users`` and ``ratings`` from the cleaned Parquet datasets,
    under their declared schemas, with books and users range-partitioned and clustered.

    ``books`` and ``users`` are views of the partitioned tables ``<name>_by_range`` that leave
    out the partition column, so they have the columns of the cleaned datasets."""
    cleaned = read_cleaned(spark, out_dir)
    rows = [(name, store_loaded(spark, name, cleaned[name], prefix).count()) for name in ("books", "users", "ratings")]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


LOAD_LAYOUTS: dict[str, dict] = {
    "books": dict(partitioning=BOOKS_TABLE_LAYOUT, cluster_by=["author"], spread_by=["isbn"]),
    "users": dict(partitioning=USERS_TABLE_LAYOUT, cluster_by=["country"], spread_by=["user_id"]),
    "ratings": {},
}


def store_loaded(spark: SparkSession, name: str, cleaned: DataFrame, prefix: str = "") -> DataFrame:
    """Replace one of the typed tables from its cleaned dataset; returns the stored table."""
    typed = widen_integers(cleaned).to(spark.createDataFrame([], LOAD_SCHEMAS[name]).schema)
    if LOAD_LAYOUTS[name]:
        save_table(typed, f"{prefix}{name}_by_range", **LOAD_LAYOUTS[name])
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}{name} AS SELECT {', '.join(typed.columns)} FROM {prefix}{name}_by_range")
    else:
        save_table(typed, prefix + name)
    return spark.table(prefix + name)


def _stored_table(spark: SparkSession, name: str) -> DataFrame:
    return read_latest(spark, table_path(spark, "tables", name))


def loaded_cleaned(spark: SparkSession, prefix: str = "") -> dict[str, DataFrame]:
    """The loaded tables as the cleaned datasets (partition bucket columns dropped), read
    from their stored location so a later session can use them too."""
    books = _stored_table(spark, prefix + "books_by_range").drop(BOOKS_TABLE_LAYOUT.bucket_column)
    users = _stored_table(spark, prefix + "users_by_range").drop(USERS_TABLE_LAYOUT.bucket_column)
    return {"books": books, "users": users, "ratings": _stored_table(spark, prefix + "ratings")}


def stored_models(spark: SparkSession, data_dir: str, as_of=None, prefix: str = "") -> ModelSet:
    """Models over the outputs stored by the last refresh: staging and intermediate models
    are computed from the loaded tables, and every stored mart-layer table is read as it is,
    so reports do not recompute the chain from the raw exports."""
    cleaned = loaded_cleaned(spark, prefix)
    models = ModelSet(load_raw(spark, data_dir), resolve_as_of(spark, as_of), cleaned=cleaned)
    return models.with_models(**stored_marts(spark, prefix))


def stored_marts(spark: SparkSession, prefix: str = "") -> dict[str, DataFrame]:
    """The mart-layer tables in the store by name, without partition bucket columns."""
    stored = {}
    for name, layout in TABLE_LAYOUTS.items():
        if latest_version(spark, table_path(spark, "tables", prefix + name)):
            part = layout.get("partitioning")
            df = _stored_table(spark, prefix + name)
            stored[name] = df.drop(part.bucket_column) if part else df
    return stored


# ---- publishing ------------------------------------------------------------------------

TABLE_LAYOUTS: dict[str, dict] = {
    "dim_books": dict(partitioning=DIM_BOOKS_LAYOUT, cluster_by=["author", "book_age_category"], spread_by=["isbn"]),
    "dim_users": dict(partitioning=DIM_USERS_LAYOUT, cluster_by=["country", "age_group"], spread_by=["user_id"]),
    "fct_ratings": dict(cluster_by=["user_id", "isbn"]),
    "mart_book_analytics": dict(cluster_by=["author", "country"], spread_by=["isbn", "user_id"], interleaved=True),
    "mart_book_geography": {},
    "mart_top_authors": {},
    "mart_final_book_analytics": dict(cluster_by=["author", "country"], spread_by=["isbn", "user_id"], interleaved=True),
}


def publish(spark: SparkSession, name: str, df: DataFrame, prefix: str = "") -> DataFrame:
    """Store a mart-layer model as a table with its layout; returns the stored table
    without partition bucket columns."""
    layout = TABLE_LAYOUTS[name]
    save_table(df, prefix + name, **layout)
    stored = spark.table(prefix + name)
    part = layout.get("partitioning")
    return stored.drop(part.bucket_column).select(*df.columns) if part else stored.select(*df.columns)


def books_by_year_range(spark: SparkSession, table: str, lo: int, hi: int) -> DataFrame:
    """Stored book dimension rows with ``lo <= release_year < hi``, reading only the
    partitions that can hold them."""
    return read_range(spark, table, DIM_BOOKS_LAYOUT, lo, hi)


# ---- model build -----------------------------------------------------------------------

MODEL_BUILD_SCHEMA = StructType([
    StructField("model", StringType()), StructField("status", StringType()),
    StructField("row_count", LongType()), StructField("error_failures", LongType()),
])


class ChecksFailed(RuntimeError):
    """Raised by runs that must stop when an error-severity check fails."""


def _ancestors(name: str) -> set[str]:
    out: set[str] = set()
    for parent in MODEL_INPUTS[name]:
        out |= {parent} | _ancestors(parent)
    return out


def model_build(spark: SparkSession, models: ModelSet, prefix: str = "",
                results_table: str = "quality_results") -> tuple[DataFrame, DataFrame]:
    """Build the thirteen models in dependency order, checking each right after it is built.

    Staging and intermediate models become temporary views; the seven mart-layer models
    become stored tables read back by their descendants. A model whose ancestor has a
    failing error check is skipped, and its table from an earlier run is retired. Returns (one row per model, all check results); check
    results are stored in ``results_table``.
    """
    checkpoint_root(spark)
    checks = catalogue_checks(models.as_of)
    built: dict[str, DataFrame] = {}
    failed: set[str] = set()
    rows = []
    results: list[DataFrame] = []
    current = models
    for name in MODEL_NAMES:
        if _ancestors(name) & failed:
            if name not in VIEW_MODELS:
                retire_table(spark, prefix + name)
            rows.append((name, "skipped", None, None))
            continue
        df = current.model(name)
        if name in VIEW_MODELS:
            df = materialize(df.checkpoint() if name in KEPT_VIEWS else df, prefix + name, "view")
        else:
            df = publish(spark, name, df, prefix)
        built[name] = df
        current = current.with_models(**{name: df})
        own = [c for c in checks if c.model == name]
        errors = 0
        if own:
            frames = {**built}
            res = q.run_checks(frames, own).collect()
            results.append(spark.createDataFrame(res, "model string, check_type string, column_name string, "
                                                      "severity string, failures bigint, status string"))
            errors = sum(1 for r in res if r["severity"] == q.ERROR and r["failures"] > 0)
        if errors:
            failed.add(name)
        rows.append((name, "built", built[name].count(), errors))
    check_rows = results[0]
    for r in results[1:]:
        check_rows = check_rows.unionByName(r)
    write_table(check_rows, prefix + results_table)
    return spark.createDataFrame(rows, MODEL_BUILD_SCHEMA), spark.table(prefix + results_table)


def raise_on_errors(build_rows: DataFrame) -> None:
    """Stop the application when any built model has a failing error-severity check."""
    bad = [r["model"] for r in build_rows.where(F.col("error_failures") > 0).collect()]
    if bad:
        raise ChecksFailed(f"error-severity checks failed on: {', '.join(bad)}")


def full_refresh_run(spark: SparkSession, raw: RawTables, out_dir: str, as_of: dt.datetime,
                     prefix: str = "") -> DataFrame:
    """Clean, load, build all models and run all checks, replacing every output; returns
    the model build rows."""
    cleaning_run(spark, raw, out_dir, as_of)
    load_cleaned_tables(spark, out_dir, prefix)
    models = ModelSet(raw, as_of, cleaned=loaded_cleaned(spark, prefix))
    rows, _ = model_build(spark, models, prefix)
    return rows


def csv_full_refresh_run(spark: SparkSession, raw: RawTables, landing_dir: str, out_dir: str, as_of: dt.datetime,
                         prefix: str = "") -> DataFrame:
    """Land books, users, ratings and author aliases as CSV exports, then do the full refresh from
    these files alone; empty texts count as NULL.

    Each run lands new folders and reads exactly those once they are complete, so exports left
    half-written by a stopped run are never read.
    """
    landed = {}
    for name in ("books", "users", "ratings", "author_aliases"):
        table = getattr(raw, name)
        landed[name] = csv_scan(spark, export_csv(table, f"{landing_dir.rstrip('/')}/{name}"), table.schema, line_sep="\n")
    return full_refresh_run(spark, replace(raw, **landed), out_dir, as_of, prefix)


def land_raw_if_empty(spark: SparkSession, raw: RawTables, landing_dir: str) -> DataFrame:
    """Land the raw books, users and ratings as CSV files only into an empty landing folder."""
    landed, n = land_if_empty(spark, {"books": raw.books, "users": raw.users, "ratings": raw.ratings}, landing_dir)
    return spark.createDataFrame([(landed, n)], StructType([
        StructField("landed", BooleanType()), StructField("rows_written", LongType())]))

