"""Distributed ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookflow.config import checkpoint_root


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "grank", partitions: int | None = None) -> DataFrame:
    """Consecutive ranks 1..n over the whole frame in ``order`` (which must be a total order).

    Rows are range-partitioned on the order, numbered inside each range, and shifted by the
    number of rows in all earlier ranges. Only the per-range counts (one row per partition)
    pass through the driver; no task ever holds more than one range. The numbered rows are
    checkpointed, because Spark samples other range limits each time it evaluates them.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    ranged = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))).checkpoint()
    sizes = sorted((r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part, size in sizes:
        offsets.append((part, running))
        running += size
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("bigint")).limit(0)
    table = spark.createDataFrame(offsets, "_part int, _offset bigint")
    return ranged.join(F.broadcast(table), "_part").withColumn(
        name, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")
