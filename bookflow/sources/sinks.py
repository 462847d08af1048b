"""Writers and readers for stored datasets and tables.

Layouts follow the warehouse conventions of the catalogue: integer range partitions
(fixed-width buckets of a numeric column, with separate buckets for NULL and for values
outside the declared range) and clustering (rows with similar keys stored together, so
Parquet min/max statistics let readers skip row groups).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bookflow.config import table_path
from bookflow.sources.raw import CSV_NULL


@dataclass(frozen=True)
class RangePartitioning:
    """Buckets ``[start + i*step, start + (i+1)*step)`` of ``column`` for ``start <= v < end``.

    NULL values go to the NULL bucket; values outside ``[start, end)`` go to the bucket
    ``start - step``, which no in-range value can reach.
    """

    column: str
    start: int
    end: int
    step: int

    @property
    def bucket_column(self) -> str:
        return f"{self.column}_range"

    @property
    def out_of_range_bucket(self) -> int:
        return self.start - self.step

    def bucket(self) -> Column:
        c = F.col(self.column)
        inside = (c >= self.start) & (c < self.end)
        base = F.lit(self.start).cast("bigint")
        in_bucket = base + F.floor((c - self.start) / self.step).cast("bigint") * self.step
        return F.when(c.isNull(), F.lit(None).cast("bigint")).when(inside, in_bucket).otherwise(
            F.lit(self.out_of_range_bucket).cast("bigint"))

    def buckets_for(self, lo: int, hi: int) -> list[int]:
        """Buckets that can hold values ``lo <= v < hi``."""
        out = []
        first = max(lo, self.start)
        last = min(hi, self.end)
        if first < last:
            b = self.start + ((first - self.start) // self.step) * self.step
            while b < last:
                out.append(b)
                b += self.step
        if lo < self.start or hi > self.end:
            out.append(self.out_of_range_bucket)
        return out


# Ending of the folder that marks a table as retired.
RETIRED = "-retired"
# Version folders that this application wrote; it removes no others.
_WRITTEN: set[str] = set()


def new_version(path: str) -> str:
    """A folder below ``path`` for one complete rewrite of a dataset; later ones sort last."""
    version = f"{path.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _WRITTEN.add(version)
    return version


def drop_superseded(spark: SparkSession, path: str) -> list[str]:
    """Remove the older versions below ``path`` that this application wrote, all of them if the
    table is retired.

    Returns the older versions of other applications, which stay for the store's owner to remove.
    """
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return []
    names = sorted(f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory())
    newest = next((n for n in reversed(complete_folders(spark, path)) if n.startswith("version-")), "")
    left = []
    for version in (f"{path.rstrip('/')}/{n}" for n in names if n.startswith("version-") and not n.endswith(RETIRED) and n < newest):
        if version in _WRITTEN:
            _fs(spark, version)[0].delete(_fs(spark, version)[1], True)
            _WRITTEN.discard(version)
        else:
            left.append(version)
    return left


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    fs, folder = _fs(spark, path)
    fs.delete(folder, True)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the completely written dataset folders directly below ``path``, in order."""
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()]
    return sorted((n for n in names if fs.exists(_fs(spark, f"{path}/{n}/_SUCCESS")[1])), key=lambda n: n.split("-")[1:])


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest completely written version below ``path``; None when there is none.

    Writers never touch a version again, so a reader keeps a whole dataset however many runs
    replace it meanwhile. Versions that nobody reads any more can be removed by age. A table
    retired after its last version has none.
    """
    path = path.rstrip("/")
    done = [n for n in complete_folders(spark, path) if n.startswith("version-")]
    return f"{path}/{done[-1]}" if done and not done[-1].endswith(RETIRED) else None


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the dataset at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete dataset below {path}")
    return spark.read.parquet(version)


def parquet_sink(df: DataFrame, path: str) -> str:
    """Write a new version of the Parquet dataset at ``path``; ``read_latest`` finds it once
    complete. Returns the version's folder."""
    version = new_version(path)
    df.write.parquet(version)
    return version


def z_order(a: Column, b: Column) -> Column:
    """A sort key that keeps rows together which are near in both text columns.

    The bits of the first three bytes of both texts alternate, so any range of keys spans a narrow
    range of either column. NULL sorts as the empty text.
    """
    def spaced(text: Column) -> Column:
        start = F.rpad(F.hex(F.substring(F.encode(F.coalesce(text, F.lit("")), "utf-8"), 1, 3)), 6, "0")
        # Binary digits read as digits of base 4 have a gap of one bit between them.
        return F.conv(F.conv(start, 16, 2), 4, 10).cast("bigint")

    return F.shiftleft(spaced(a), 1).bitwiseOR(spaced(b))


def clustered(df: DataFrame, cluster_by: Sequence[str], spread_by: Sequence[str] = (), interleaved: bool = False) -> DataFrame:
    """Range-partition and sort rows on the cluster columns so each file holds a narrow key
    range. ``spread_by`` adds high-cardinality columns to the range key, so one very common
    cluster value is split across several tasks instead of landing in one.

    Filters on the first column alone skip most files. With ``interleaved``, those on either
    of two text columns do."""
    keys = [*cluster_by, *spread_by]
    if interleaved:
        a, b = cluster_by
        # A column, as a sort would compute an expression again in every comparison.
        df, keys = df.withColumn("_near", z_order(F.col(a), F.col(b))), ["_near", *keys]
    if not keys:
        return df
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_near")


def save_table(df: DataFrame, name: str, cluster_by: Sequence[str] = (), spread_by: Sequence[str] = (),
               partitioning: RangePartitioning | None = None, interleaved: bool = False) -> None:
    """Replace the catalog table ``name`` with ``df``, laid out as requested."""
    out = df
    partition_cols: list[str] = []
    if partitioning is not None:
        out = out.withColumn(partitioning.bucket_column, partitioning.bucket())
        partition_cols = [partitioning.bucket_column]
    out = clustered(out, [*partition_cols, *cluster_by], spread_by, interleaved) if (partition_cols or cluster_by) else out
    write_table(out, name, partition_cols)


def write_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Replace catalog table ``name`` with ``df``, stored as a new Parquet version in the store folder.

    The catalog points to the new version once it is complete; earlier versions stay for
    their readers. A later session finds the table with ``read_latest``.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format("parquet").option("path", new_version(table_path(spark, "tables", name)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def retire_table(spark: SparkSession, name: str) -> None:
    """Take the table ``name`` out of use until it is written again.

    It leaves the catalog, and an empty newer version hides its stored ones from
    ``read_latest``. Stored files stay for those who still read them.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    path = table_path(spark, "tables", name)
    if latest_version(spark, path):
        fs, done = _fs(spark, f"{new_version(path)}{RETIRED}/_SUCCESS")
        fs.create(done).close()


def materialize(df: DataFrame, name: str, kind: str = "view", **layout) -> DataFrame:
    """Publish a result under ``name``: a temporary view (recomputed by each reader) or a
    stored table (written once, with an optional layout). Returns the published rows."""
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        save_table(df, name, **layout)
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return df.sparkSession.table(name)


def read_range(spark: SparkSession, name: str, partitioning: RangePartitioning, lo: int, hi: int) -> DataFrame:
    """Rows of a range-partitioned table with ``lo <= column < hi``, reading only the
    partitions that can hold them (the bucket predicate prunes directories)."""
    table = spark.table(name)
    buckets = partitioning.buckets_for(lo, hi)
    c = F.col(partitioning.column)
    pruned = table.where(F.col(partitioning.bucket_column).isin(*buckets)) if buckets else table.where(F.lit(False))
    return pruned.where((c >= lo) & (c < hi)).drop(partitioning.bucket_column)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one file (searched recursively)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return False
    if fs.getFileStatus(hpath).isFile():
        return True
    return bool(fs.listFiles(hpath, True).hasNext())


def export_csv(df: DataFrame, path: str) -> str:
    """Write a new CSV version of a dataset below ``path`` and return its folder.

    Files have a header; every value is quoted and quotes in it are doubled, so spaces, commas
    and line breaks survive. NULL and the empty text both become an empty field.
    """
    version = new_version(path)
    (df.write.option("header", True).option("quoteAll", True).option("escape", '"').option("lineSep", "\n")
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(version))
    return version


def land_if_empty(spark: SparkSession, frames: dict[str, DataFrame], landing_dir: str) -> tuple[bool, int]:
    """Write each frame as CSV with a header to ``<landing_dir>/<name>`` when the landing
    folder holds no files yet; otherwise write nothing. Returns (landed, rows written).
    Values are written unchanged (no trimming); NULL is written as ``CSV_NULL``.

    All tables land or none: they are written to a hidden folder first, which gets another name
    once all are complete, and are moved from there. A run after a stop in between starts
    anew or moves the rest, so nothing that has landed is ever overwritten.
    """
    root = landing_dir.rstrip("/")
    fs, folder = _fs(spark, root)
    entries = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    ready = next((n for n in entries if n.startswith(_LANDED)), None)
    if ready is None or not fs.listStatus(_fs(spark, f"{root}/{ready}")[1]):
        if any(folder_has_files(spark, f"{root}/{n}") for n in entries if not n.startswith((_LANDING, _LANDED))):
            return False, 0
        staging, total = f"{root}/{_LANDING}{uuid.uuid4().hex}", 0
        for name, df in frames.items():
            seen = Observation(f"landed_{name}")
            (df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
             .option("header", True).option("escape", '"').option("nullValue", CSV_NULL)
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .csv(f"{staging}/{name}"))
            total += int(seen.get["rows"])
        ready = f"{_LANDED}{total}"
        _move(spark, staging, f"{root}/{ready}")
    for table in [f.getPath().getName() for f in fs.listStatus(_fs(spark, f"{root}/{ready}")[1])]:
        _move(spark, f"{root}/{ready}/{table}", f"{root}/{table}")
    return True, int(ready.removeprefix(_LANDED))


# Hidden folders of tables being written and of complete ones, the latter followed by their rows.
_LANDING, _LANDED = "_landing-", "_landed-"


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _fs(spark, source)
    if fs.exists(_fs(spark, target)[1]) or not fs.rename(path, _fs(spark, target)[1]):
        raise FileExistsError(f"cannot move {source} to {target}")
