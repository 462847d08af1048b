"""Run settings shared by every job: the load date, storage roots and session defaults."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

# Session setting that pins the load date (ISO-8601, UTC) of a run.
AS_OF_CONF = "spark.bookflow.asOf"
# Load date used when a run does not pin one: the date the published raw exports were
# cut, so that re-running a job on the same exports reproduces the same tables.
PINNED_AS_OF = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)

# Session setting naming the folder where jobs store tables and cleaned datasets.
STORE_CONF = "spark.bookflow.store.dir"


def resolve_as_of(spark: SparkSession, as_of: dt.datetime | str | None = None) -> dt.datetime:
    """The load timestamp of a run: the argument, else the session setting, else the pinned date."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or PINNED_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def as_of_year(as_of: dt.datetime) -> int:
    return as_of.astimezone(dt.timezone.utc).year


def store_root(spark: SparkSession) -> str:
    """Folder for stored tables: ``spark.bookflow.store.dir``, else Spark's warehouse folder.

    Both name shared storage on a cluster, so stored outputs survive executor loss.
    """
    root = spark.conf.get(STORE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder (``spark.checkpoint.dir``).

    When the session has none, one is set below the store folder, which is shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or f"{store_root(spark)}/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def table_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([store_root(spark), *parts])


def local_session(app: str = "bookflow", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the settings the jobs are tuned for (used by tests and local runs)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("BOOKFLOW_DRIVER_MEMORY", "8g"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
