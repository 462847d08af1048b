"""Structured Streaming jobs over the raw ratings and the rating change feed.

Every job keeps one stored result per key, and its values combine in any order: the greatest
change, the least rating, a sum. So a micro-batch only stores the results of its own rows in
a new folder, and readers combine the folders. No state is held between batches, nothing
stored is rewritten in place, and a batch replayed after a failure is stored once.

Progress lies beside the results, in a folder named after the job and its source: a later
session continues where the last one stopped, and jobs over different sources stay apart.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bookflow.config import table_path
from bookflow.plans import updates as upd
from bookflow.sources.raw import RATING_UPDATES_SCHEMA, RATINGS_RAW_SCHEMA
from bookflow.sources.sinks import complete_folders

# After so many batches one folder with the results of all of them is written, which bounds
# the folders that readers combine.
COMBINE_EVERY = 32

# How stream jobs run: None processes everything available and stops (scheduled runs);
# an interval such as "1 minute" keeps the query running with that trigger.
CONTINUOUS_CONF = "spark.bookflow.stream.interval"


@dataclass(frozen=True)
class StreamTable:
    """A stored stream output: one row per key, each value combined by its aggregate function."""

    path: str
    keys: tuple[str, ...]
    values: dict[str, Callable[[str], Column]]
    schema: StructType

    def combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[combine(name).alias(name) for name, combine in self.values.items()])

    def folders(self, spark: SparkSession) -> dict[int, str]:
        """Complete folders by batch: the newest that covers all batches before it, and later ones."""
        found: dict[int, str] = {}
        for name in complete_folders(spark, self.path):
            kind, batch, _ = name.split("-")
            if kind == "all":
                found = {}
            found[int(batch)] = f"{self.path}/{name}"
        return found

    def read(self, spark: SparkSession) -> DataFrame:
        """The results over all batches stored so far; empty before the first."""
        folders = self.folders(spark).values()
        if not folders:
            return spark.createDataFrame([], self.schema)
        return self.combined(spark.read.schema(self.schema).parquet(*folders))

    def store(self, batch: DataFrame, number: int) -> None:
        """Add the results of one batch, unless an earlier attempt has stored them."""
        spark = batch.sparkSession
        if number <= max(self.folders(spark), default=-1):
            return
        rows, kind = self.combined(batch), "batch"
        if number % COMBINE_EVERY == COMBINE_EVERY - 1:
            rows, kind = self.combined(rows.unionByName(self.read(spark))), "all"
        rows.write.parquet(f"{self.path}/{kind}-{number:012d}-{uuid.uuid4().hex}")


def _folder(spark: SparkSession, job: str, source_dir: str) -> str:
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return table_path(spark, "streams", f"{job}_{source}")


def file_stream(spark: SparkSession, source_dir: str, table: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files named ``<table>*.parquet`` that arrive in ``source_dir``
    (for example ``rating_updates-2026-01-01.parquet``)."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{table}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _change_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return upd.with_update_keys(
        file_stream(spark, source_dir, "rating_updates", RATING_UPDATES_SCHEMA, max_files_per_trigger))


def run_to_end(spark: SparkSession, writer) -> None:
    """Start a streaming query and return once the input available now is processed.
    Without ``spark.bookflow.stream.interval`` the query then stops; with it, the query
    keeps running with that trigger."""
    interval = spark.conf.get(CONTINUOUS_CONF, None)
    if interval:
        writer.trigger(processingTime=interval).start().processAllAvailable()
    else:
        writer.trigger(availableNow=True).start().awaitTermination()


def maintain(spark: SparkSession, folder: str, rows: DataFrame, keys: tuple[str, ...],
             values: dict[str, Callable[[str], Column]],
             admit: Callable[[DataFrame, DataFrame], DataFrame] = lambda batch, stored: batch) -> StreamTable:
    """Keep the combined ``values`` per key of the streamed ``rows`` in ``folder``.

    ``admit`` picks the rows of a batch that count, given what is stored of earlier batches.
    """
    schema = rows.groupBy(*keys).agg(*[combine(name).alias(name) for name, combine in values.items()]).schema
    table = StreamTable(f"{folder}/results", keys, values, schema)

    def store(batch: DataFrame, number: int) -> None:
        table.store(admit(batch, table.read(batch.sparkSession)), number)

    run_to_end(spark, rows.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/progress"))
    return table


# ---- current ratings from the change feed ------------------------------------------------

def latest_changes(spark: SparkSession, source_dir: str, job: str = "latest_changes") -> StreamTable:
    """The winning valid change of every (reader, ISBN), deletes included, so that a change
    arriving late never brings back a deleted rating."""
    valid = _change_stream(spark, source_dir).where(upd.update_problem().isNull())
    return maintain(spark, _folder(spark, job, source_dir),
                    valid.select("user_id", F.col("isbn_key").alias("isbn"), upd.winner_struct().alias("change")),
                    ("user_id", "isbn"), {"change": F.max})


def current_ratings(changes: DataFrame) -> DataFrame:
    """Ratings whose winning change is an upsert."""
    return changes.where(~F.col("change.is_delete")).select(
        "user_id", "isbn", F.col("change.book_rating").cast("int").alias("book_rating"),
        F.col("change.changed_at").alias("updated_at"))


def book_totals(current: DataFrame) -> DataFrame:
    """Explicit ratings and their mean per book that has any."""
    return current.where(F.col("book_rating") > 0).groupBy("isbn").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("book_rating").alias("avg_rating"))


def quarantine_invalid_changes(spark: SparkSession, source_dir: str) -> str:
    """Store changes that cannot be applied, with the reason; returns their folder."""
    folder = _folder(spark, "invalid_changes", source_dir)
    invalid = _change_stream(spark, source_dir).withColumn("reason", upd.update_problem()).where("reason IS NOT NULL")
    run_to_end(spark, invalid.select(*RATING_UPDATES_SCHEMA.names, "reason").writeStream.format("parquet")
               .option("path", f"{folder}/results").option("checkpointLocation", f"{folder}/progress"))
    return f"{folder}/results"


# ---- raw ratings, deduplicated as they arrive -------------------------------------------

def least_ratings(spark: SparkSession, source_dir: str) -> StreamTable:
    """The least rating of every raw (user_id, ISBN)."""
    raw = file_stream(spark, source_dir, "ratings_raw", RATINGS_RAW_SCHEMA)
    return maintain(spark, _folder(spark, "least_ratings", source_dir),
                    raw.select("user_id", F.col("ISBN").alias("isbn"), "book_rating"),
                    ("user_id", "isbn"), {"book_rating": F.min})


def stamped(ratings: DataFrame, as_of: dt.datetime) -> DataFrame:
    return ratings.withColumn("ingested_at", F.lit(as_of))


# ---- the feed without redeliveries ------------------------------------------------------

def distinct_changes(spark: SparkSession, source_dir: str) -> StreamTable:
    """One row per distinct change (redeliveries collapsed) with its earliest arrival."""
    feed = file_stream(spark, source_dir, "rating_updates", RATING_UPDATES_SCHEMA)
    return maintain(spark, _folder(spark, "distinct_changes", source_dir), feed,
                    ("user_id", "ISBN", "book_rating", "op", "changed_at"), {"received_at": F.min})


# ---- hourly counts ----------------------------------------------------------------------

COUNTS = {"updates": F.sum, "upserts": F.sum, "deletes": F.sum}


def _hour(time: str) -> Column:
    seconds = F.unix_timestamp(time)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def _counted(feed: DataFrame) -> DataFrame:
    """Changes with the hour of their change time and 1 or 0 for each count."""
    return feed.where("changed_at IS NOT NULL").withColumns({
        "window_start": _hour("changed_at"), "updates": F.lit(1).cast("bigint"),
        "upserts": F.coalesce(F.col("op_key") == upd.UPSERT, F.lit(False)).cast("bigint"),
        "deletes": F.coalesce(F.col("op_key") == upd.DELETE, F.lit(False)).cast("bigint")})


def hourly_key_counts(spark: SparkSession, source_dir: str) -> StreamTable:
    """Changes per change hour and key, exact for late rows of any delay."""
    keys = ("window_start", "user_id", "isbn_key")
    rows = _counted(_change_stream(spark, source_dir)).select(*keys, *COUNTS)
    return maintain(spark, _folder(spark, "hourly_key_counts", source_dir), rows, keys, COUNTS)


def hourly_rollup(per_key: DataFrame) -> DataFrame:
    return per_key.groupBy("window_start").agg(
        *[F.sum(name).alias(name) for name in COUNTS], F.count(F.lit(1)).alias("keys"))


def on_time_counts(spark: SparkSession, source_dir: str, delay: dt.timedelta = dt.timedelta(days=1),
                   max_files_per_trigger: int | None = None) -> StreamTable:
    """Changes per change hour and arrival hour, without those that come too late.

    A change is too late when its change time is more than ``delay`` behind the latest one that
    arrived in an earlier hour. Files must arrive in the order of ``received_at``; how the
    feed is cut into files and batches then makes no difference.
    """
    rows = _counted(_change_stream(spark, source_dir, max_files_per_trigger)).select(
        "window_start", _hour("received_at").alias("arrived"), *COUNTS, F.col("changed_at").alias("latest"))

    def on_time(batch: DataFrame, stored: DataFrame) -> DataFrame:
        # One row per hour, so the ordered window stays small however many changes there are.
        hours = (batch.select("arrived", "latest").unionByName(stored.select("arrived", "latest"))
                 .groupBy("arrived").agg(F.max("latest").alias("latest")))
        earlier = Window.orderBy("arrived").rowsBetween(Window.unboundedPreceding, -1)
        seen = hours.select(F.col("arrived").alias("_arrived"), F.max("latest").over(earlier).alias("_seen"))
        return (batch.join(seen, F.col("arrived").eqNullSafe(F.col("_arrived")))
                .where(F.col("_seen").isNull() | (F.col("latest") >= F.col("_seen") - F.lit(delay))).drop("_arrived", "_seen"))

    return maintain(spark, _folder(spark, "on_time_counts", source_dir), rows, ("window_start", "arrived"),
                    COUNTS | {"latest": F.max}, on_time)


def on_time_rollup(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start").agg(*[F.sum(name).alias(name) for name in COUNTS]).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), *COUNTS)
