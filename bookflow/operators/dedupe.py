"""Deterministic deduplication.

Survivors are chosen with ``groupBy(keys).agg(min(struct(...)))`` rather than a
``row_number`` window: ``min`` is computed partially on the map side, so a key holding a
large share of all rows is reduced to one candidate per task before the shuffle, and no
task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(cols: Sequence[str], nulls_last: bool = True) -> Column:
    fields = []
    for i, c in enumerate(cols):
        if nulls_last:
            fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return F.struct(*fields)


def least_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None,
                  nulls_last: bool = True) -> DataFrame:
    """One row per distinct ``keys`` value (NULL is one value): the least row by ``order``
    ascending (text by code point, NULLs last), then by the remaining columns.

    Keeps the input's column order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = [c for c in (order or rest) if c not in keys]
    tail = [c for c in rest if c not in order]
    ranked = order + tail
    best = df.groupBy(*keys).agg(F.min(_order_struct(ranked, nulls_last)).alias("_best"))
    picked = {c: F.col(f"_best._v{i}").alias(c) for i, c in enumerate(ranked)}
    return best.select(*[F.col(c) if c in keys else picked[c] for c in df.columns])
