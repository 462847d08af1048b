"""Mixing document sources to target weights with a limit on repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookflow.config import checkpoint_root

# Each source's documents fall into so many parts by a seeded hash; a fractional repetition takes
# the first parts that come nearest to its share.
PARTS = 1 << 13
# The plan, one row per source, is broadcast up to so many sources; beyond, documents are shuffled by source.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """``(source, weight)`` for the distinct sources by code point, null last, weights repeating."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (sources.select("source").distinct().withColumn("_place", order % len(cycle))
            .select("source", F.element_at(F.array(*map(F.lit, cycle)), F.col("_place") + 1).alias("weight")))


def source_targets(sizes: DataFrame, max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``(source, source_size, weight)``: words to take of each source.

    The targets sum to all words, in proportion to the weights; a source stops at ``max_epochs``
    times its size and the others share its excess in proportion, until none is above.
    The level of words per weight only rises, and each pass adds the sources it fills. Null and
    non-positive weights take nothing.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    most = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        full = (most <= weight * level) & (weight > 0)
        total, filled, open_weight = sizes.agg(
            F.sum("source_size").cast("double"), F.sum(F.when(full, most).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(weight))).first()
        if not total or not open_weight:
            break
        higher = (total - filled) / open_weight
        if higher <= level:
            break
        level = higher
    target = F.when(weight > 0, F.least(most, weight * level)).otherwise(0.0)
    return sizes.withColumn("target", target if open_weight else F.when(weight > 0, most).otherwise(0.0))


def mixing_plan(documents: DataFrame, weights: DataFrame | None = None, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """One row per source: ``(source, source_size, target, whole, last_part)``.

    Every document of the source is taken ``whole`` times, and once more if its part
    (``document_part``) is at most ``last_part``.
    """
    checkpoint_root(documents.sparkSession)
    parts = (documents.select("source", word_count(F.col("text")).alias("size"), document_part(seed).alias("part"))
             .groupBy("source", "part").agg(F.sum("size").alias("size")).checkpoint())
    sizes = parts.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = cycled_weights(sizes) if weights is None else weights
    weights = weights.select(F.col("source").alias("_source"), "weight")
    plan = source_targets(
        sizes.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").checkpoint(), max_epochs)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("whole", F.floor(ratio)).withColumn("rest", (ratio - F.floor(ratio)) * F.col("source_size"))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("part"))
    ends = (parts.select("source", "part", so_far.alias("words"))
            .unionByName(sizes.select("source", F.lit(-1).alias("part"), F.lit(0).cast("bigint").alias("words")))
            .withColumnRenamed("source", "_source"))
    last = (ends.join(plan.select("source", "rest"), F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("_source").agg(F.min(F.struct(F.abs(F.col("words") - F.col("rest")), "part"))["part"].alias("last_part")))
    return (plan.join(last, F.col("source").eqNullSafe(F.col("_source")))
            .select("source", "source_size", "target", "whole", "last_part").checkpoint())


def document_part(seed: int) -> Column:
    """The part of its source that a document belongs to, from its doc_id and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(PARTS)).cast("int")


def with_repetitions(documents: DataFrame, weights: DataFrame | None = None, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """``documents`` with ``source_size``, ``target`` and ``repetitions``: how often the mix takes each.

    Documents need ``doc_id``, ``text`` and ``source``; sizes are words. ``weights`` has
    ``(source, weight)``; without it, the sources weigh 1, 2, 3 in turn. Each source's words
    taken come near its target: the difference is at most half of one part, or of one
    document where that is larger. Null is a source of its own; documents without words
    are taken as often as others of their source. The same seed gives the same mix.
    Columns with the names of the new ones are replaced.
    """
    plan = mixing_plan(documents, weights, max_epochs, seed).withColumnRenamed("source", "_source")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    documents = documents.drop("source_size", "target", "repetitions")
    repetitions = F.col("whole") + (document_part(seed) <= F.col("last_part")).cast("int")
    return (documents.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("repetitions", repetitions).drop("_source", "whole", "last_part"))


def mixed(documents: DataFrame, weights: DataFrame | None = None, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its own columns."""
    rows = documents.select("doc_id", "text", "source", F.struct("*").alias("row"))
    taken = with_repetitions(rows, weights, max_epochs, seed).where("repetitions > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("repetitions").cast("int")))).select("row.*")
