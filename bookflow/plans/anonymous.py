"""Exporting ratings so that no reader can be singled out by place and age."""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bookflow.config import checkpoint_root
from bookflow.operators.joins import attach_group_stats, join_null_safe, spread_join
from bookflow.sources.sinks import delete_folder, parquet_sink

TRAITS = ["country", "region", "city", "age_group"]
# Order in which traits are hidden from readers who are too few to share them.
HIDE = ["city", "region", "age_group", "country"]
HIDDEN = "*"


def shared_traits(readers: DataFrame, k: int) -> DataFrame:
    """``readers`` (user_id and traits) with traits hidden until at least ``k`` readers share them.

    Every round hides one more trait of the readers left and places those whose traits then
    belong to ``k`` of them or more. Readers left after the last round, fewer than ``k``, are
    dropped. Rounds work on the distinct combinations with their number of readers.
    """
    checkpoint_root(readers.sparkSession)
    own = [f"own_{c}" for c in TRAITS]
    left = (readers.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"))
            .select(*TRAITS, *[F.col(c).alias(o) for c, o in zip(TRAITS, own)], "n").checkpoint())
    placed = None
    for hidden in [None, *HIDE]:
        if hidden:
            left = left.withColumn(hidden, F.lit(HIDDEN))
        counted = attach_group_stats(left, TRAITS, [F.sum("n").alias("sharing")]).checkpoint()
        found = counted.where(F.col("sharing") >= k).drop("sharing")
        placed = found if placed is None else placed.unionByName(found)
        left = counted.where(F.col("sharing") < k).drop("sharing")
    shown = placed.select(*[F.col(c).alias(f"shown_{c}") for c in TRAITS], *[F.col(o).alias(c) for c, o in zip(TRAITS, own)])
    return join_null_safe(readers, shown, TRAITS, "inner").select("user_id", *[F.col(f"shown_{c}").alias(c) for c in TRAITS])


@F.pandas_udf(StringType())
def random_id(values: pd.Series) -> pd.Series:
    """A random id per row from the operating system, which no plan, log or seed reproduces."""
    return pd.Series([os.urandom(16).hex() for _ in range(len(values))], dtype="object")


def export_anonymous_ratings(fct_ratings: DataFrame, int_users: DataFrame, path: str, k: int = 10) -> str:
    """Write all ratings of readers who share place and age with ``k - 1`` others; returns the folder.

    Readers get random ids, new ones in every export. Which id belongs to whom is stored only while
    the export is written, so that tasks that run again use the same ids, and removed afterwards.
    """
    spark = fct_ratings.sparkSession
    ids = f"{checkpoint_root(spark)}/reader-ids-{uuid.uuid4()}"
    # Both are read more than once, and building the fact costs more than all that follows.
    ratings = fct_ratings.select("user_id", "isbn", "book_rating").checkpoint()
    readers = int_users.select("user_id", *TRAITS).join(ratings.select("user_id").distinct(), "user_id", "left_semi").checkpoint()
    try:
        shared_traits(readers, k).withColumn("reader", random_id.asNondeterministic()("user_id")).write.parquet(ids)
        known = spark.read.parquet(ids)
        rows = spread_join(ratings, known, "user_id")
        # Sorted by the random ids, since the order of rows could tell readers apart too.
        return parquet_sink(rows.select("reader", "isbn", "book_rating", *TRAITS).repartitionByRange("reader", "isbn")
                            .sortWithinPartitions("reader", "isbn"), path)
    finally:
        delete_folder(spark, ids)
