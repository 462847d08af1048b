"""Join helpers: lookups, alias replacement and reference checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookflow.config import checkpoint_root

# Most rows of a table that ``measured`` sends to every executor.
SMALL_ROWS = 100_000


def lookup_with_default(df: DataFrame, lookup: DataFrame, key: Column, lookup_key: str,
                        value: str, out: str, default: str) -> DataFrame:
    """Left-join a lookup on ``key == lookup_key``; a miss gives ``default`` in ``out``.

    ``lookup`` must hold at most one row per key, so the join never adds rows. No broadcast
    is forced: Spark broadcasts the lookup when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and, with adaptive execution, re-checks the
    measured size at run time, keeping a shuffle join for a lookup that turns out large.
    """
    side = lookup.select(F.col(lookup_key).alias("_lk"), F.col(value).alias("_lv"))
    joined = df.join(side, key == F.col("_lk"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_lv"), F.lit(default))).drop("_lk", "_lv")


def canonicalize(df: DataFrame, aliases: DataFrame, col: str, raw: str = "raw_author",
                 canonical: str = "canonical_author") -> DataFrame:
    """Replace ``col`` by the canonical value of alias rows whose raw value equals it exactly.

    One hop, case- and space-sensitive; repeated alias rows count once, and several
    canonical values for one raw value give one output row each. A miss keeps the input.
    The alias list is small and Spark broadcasts it by its measured size (see
    ``lookup_with_default``).
    """
    side = aliases.select(F.col(raw).alias("_raw"), F.col(canonical).alias("_canon")).distinct()
    joined = df.join(side, F.col(col) == F.col("_raw"), "left")
    return joined.select(
        *[F.coalesce(F.col("_canon"), F.col(c)).alias(c) if c == col else F.col(c) for c in df.columns]
    )


def spread_join(fact: DataFrame, parent: DataFrame, key: str, how: str = "inner", ordered: bool = False) -> DataFrame:
    """``fact.join(parent, key, how)`` for fact rows of which one key may hold a large share.

    Tasks keep their parents in a hash table and let the fact rows pass, so a frequent key takes no
    memory. With ``ordered`` they sort both instead: rows leave sorted by key, and a later shuffle
    compresses the texts that they repeat.

    Adaptive execution splits the partition of such a key over several tasks and repeats its parent
    rows for these alone, but only where a shuffle feeds the join directly. Parents are mostly
    aggregates by the same key, which need no further shuffle, so the join compares the keys as
    texts, by which no input is partitioned yet. ``how`` is inner, left or left_semi, and the key
    is a text or an integer.
    """
    same = F.concat(F.col(key)) == F.concat(F.col("_key"))
    parent = parent.withColumnRenamed(key, "_key")
    joined = fact.join(parent if ordered else parent.hint("shuffle_hash"), same, how)
    return joined.select(key, *[c for c in joined.columns if c not in (key, "_key")])


def measured(df: DataFrame) -> DataFrame:
    """``df`` computed once and, if it turns out small, broadcast by joins with it.

    Spark cannot tell beforehand how few rows a selection leaves, and shuffles the large side too.
    """
    checkpoint_root(df.sparkSession)
    done = df.checkpoint()
    return F.broadcast(done) if done.count() <= SMALL_ROWS else done


def enforce_references(fact: DataFrame, parents: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Keep fact rows whose key exists in every (parent, key) (left semi joins; NULL keys drop).

    Semi joins never multiply fact rows, whatever the parent's key multiplicity.
    """
    for parent, key in parents:
        fact = spread_join(fact, parent.select(key), key, "left_semi")
    return fact


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join where NULL keys match each other; the right's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def attach_group_stats(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Add per-group aggregates to every row: ``groupBy(keys).agg(aggs)`` joined back on the
    keys (NULL keys form one group). Unlike a window over the same keys, the aggregate
    combines on the map side and the many-to-one join back can be split when a key is
    skewed."""
    return join_null_safe(df, df.groupBy(*keys).agg(*aggs), list(keys))
