"""Exact nearest neighbours of binary codes by multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of one segment; codes are padded with zeros to whole segments.
SEGMENT_BITS = 16
# Codes and queries that meet in one task.
CODE_BLOCK, QUERY_BLOCK = 1 << 15, 1 << 10


def sign_code(vector: Column) -> Column:
    """Binary code of a numeric array: a bit per component, set where it is positive.

    The bits fill big-endian 16-bit numbers. Missing components and NaN count as not
    positive; a null vector has a null code.
    """
    spots = F.sequence(F.lit(0), F.ceil(F.size(vector) / SEGMENT_BITS).cast("int") - 1)

    def segment(i: Column) -> Column:
        part = F.slice(vector, i * SEGMENT_BITS + 1, F.lit(SEGMENT_BITS))
        bits = F.transform(part, lambda v, at: F.when((v > 0) & ~F.isnan(v), F.pow(F.lit(2), SEGMENT_BITS - 1 - at)).otherwise(0.0))
        return F.aggregate(bits, F.lit(0.0), lambda total, bit: total + bit).cast("int")

    return F.when(F.size(vector) > 0, F.transform(spots, segment))


def search_block(codes: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of ``codes`` for each row of ``queries``: (query, code, distance).

    Rows hold 16-bit segments. A code within distance ``d`` of a query agrees with it up to
    ``d // segments`` bits in some segment. So the radius in which every segment is looked up
    grows by one until the k-th smallest distance found is covered by the radii done. Ties
    at the last place go to the code that comes first.
    """
    segments = codes.shape[1]
    orders = [np.argsort(codes[:, s], kind="stable") for s in range(segments)]
    starts = [np.searchsorted(codes[o, s], np.arange((1 << SEGMENT_BITS) + 1)) for s, o in enumerate(orders)]
    masks = [np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), r)]) for r in range(SEGMENT_BITS + 1)]
    found = []
    for q, query in enumerate(queries):
        seen = np.zeros(len(codes), bool)
        for radius in range(SEGMENT_BITS + 1):
            for s in range(segments):
                keys = masks[radius] ^ int(query[s])
                low, size = starts[s][keys], starts[s][keys + 1] - starts[s][keys]
                low, size = low[size > 0], size[size > 0]
                places = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
                seen[orders[s][places]] = True
            near = np.flatnonzero(seen)
            distance = np.bitwise_count(codes[near] ^ query).sum(axis=1, dtype=np.int64)
            covered = segments * (radius + 1) - 1
            if len(near) >= min(k, len(codes)) and np.partition(distance, min(k, len(near)) - 1)[min(k, len(near)) - 1] <= covered:
                break
        best = np.lexsort((near, distance))[:k]
        found.append((np.full(len(best), q), near[best], distance[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes nearest to each query by Hamming distance, exactly.

    ``codes`` and ``queries`` have ``(id bigint, code array<int>)`` with 16-bit segments; only
    codes of equal length are compared. Returns ``query_id, neighbor_id, distance, rank``; ties go to the smaller id. A
    query that is among the codes finds itself at distance 0. Rows without id or code take
    no part; of rows with the same id, the one with the smallest code counts.

    Codes and queries are dealt into blocks of bounded size; each pair of blocks is searched in
    one task, which returns ``k`` rows per query, and the best of these are kept.
    """
    codes, queries = (d.where("id IS NOT NULL AND size(code) > 0").groupBy("id").agg(F.min("code").alias("code"))
                      for d in (codes, queries))
    n, m = codes.count(), queries.count()
    code_blocks, query_blocks = max(1, -(-n // CODE_BLOCK)), max(1, -(-m // QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.select("id", "code", F.size("code").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "neighbor_id": [], "distance": []})
        left = left.sort_values("id")
        rows = [np.stack(side["code"]).astype(np.uint16) for side in (left, right)]
        query, code, distance = search_block(rows[0], rows[1], k)
        return pd.DataFrame({"query_id": right["id"].to_numpy()[query], "neighbor_id": left["id"].to_numpy()[code], "distance": distance})

    keys = ("code_block", "query_block", "width")
    partial = (dealt(codes, keys[0], code_blocks, keys[1], query_blocks).groupBy(*keys)
               .cogroup(dealt(queries, keys[1], query_blocks, keys[0], code_blocks).groupBy(*keys))
               .applyInPandas(search, "query_id bigint, neighbor_id bigint, distance int"))
    order = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
