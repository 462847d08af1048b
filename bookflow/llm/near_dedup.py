"""Near-duplicate documents by bottom-k sketches of word shingles, confirmed on full sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookflow.config import checkpoint_root
from bookflow.llm.components import connected_components
from bookflow.llm.words import shingle_sets

# Smallest shingle hashes kept of each document for the inverted lists.
RETAINED = 48
# Of these, so many of the rarer ones index a document.
INDEXED = 16
# A value that more distinct documents retain is common: it indexes only documents that
# common values alone can make similar to others.
COMMON_ABOVE = 50
# Chance that a document that shares only common values with a similar one retains too few of them.
MISSED = 0.00005
# Distinct documents of one block, and their shingles; two blocks meet in a task.
BLOCK, BLOCK_SHINGLES = 512, 1 << 21
# Smallest hashes compared before full sets are.
COMPARED = 256


def _sketches(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_sum", pa.int64()),
                        ("set_xor", pa.int64()), ("sketch", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), s.sum(dtype=np.uint64).astype(np.int64), _xor(s), s[:RETAINED].astype(np.int64))
                    for s in shingle_sets(batch.column(1), width)]
            if rows:
                n, total, xor, low = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n, pa.int64()), pa.array(total, pa.int64()),
                     pa.array(xor, pa.int64()), pa.array(low, pa.list_(pa.int64()))], schema=schema)

    return sketch


def _xor(s: np.ndarray) -> np.int64:
    return np.bitwise_xor.reduce(s * np.uint64(0xD6E8FEB86659FD93)).astype(np.int64)


def linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs ``(i, j)`` joining sets into components under ``100 * |i & j| >= percent * |i | j|``.

    The smallest ``COMPARED`` hashes of all sets are intersected at once. Where they hold
    both sets whole, that decides; elsewhere it rules out pairs whose estimate lies more
    than six deviations below the threshold, and the full sets decide the rest. Pairs
    whose ends are joined already are not looked at again.
    """
    n = np.array([len(s) for s in sets])
    low = [s[:COMPARED] for s in sets]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in low])
    values, column, times = np.unique(np.concatenate(low), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = 8192
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [at, at + step])
        part = np.zeros((len(sets), step), np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        common += part @ part.T
    share = percent / 100
    whole = (n[:, None] <= COMPARED) & (n[None, :] <= COMPARED)
    least = COMPARED * share - 6.5 * np.sqrt(COMPARED * share * (1 - share))
    union = n[:, None] + n[None, :] - common
    near = np.where(whole, 100 * common >= percent * union, common >= least)
    near &= 100 * np.minimum.outer(n, n) >= percent * np.maximum.outer(n, n)
    waiting = np.ones(len(sets), bool)
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root], reached = False, [root]
        while reached:
            i = reached.pop()
            found = np.flatnonzero(near[i] & waiting)
            sure = whole[i, found]
            for j in found[~sure].tolist():
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both < percent * (n[i] + n[j] - both):
                    near[i, j] = near[j, i] = False
            found = found[near[i, found]]
            waiting[found] = False
            reached += found.tolist()
            yield from ((root, j) for j in found.tolist())


def _compare(width: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def edges(ids: list, texts: list, n: list, total: list) -> pa.RecordBatch:
        known = {}
        for i, s, size, check in zip(ids, shingle_sets(pa.array(texts, pa.large_string()), width), n, total):
            if len(s) == size and s.sum(dtype=np.uint64).astype(np.int64) == check:
                known[i] = s
        ids = sorted(known)
        found = list(linked([known[i] for i in ids], percent)) if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in found], pa.int64()),
                                           pa.array([ids[j] for _, j in found], pa.int64())], schema=schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, ([], [], [], [])
        for batch in batches:
            keys = np.stack([c.to_numpy() for c in batch.columns[:3]])
            cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1).tolist(), batch.num_rows]
            for first, last in zip(cuts, cuts[1:]):
                if first == last:
                    continue
                key = tuple(keys[:, first].tolist())
                if key != group and rows[0]:
                    yield edges(*rows)
                    rows = ([], [], [], [])
                group = key
                part = batch.slice(first, last - first)
                for to, column in zip(rows, part.columns[3:]):
                    to.extend(column.to_pylist())
        if rows[0]:
            yield edges(*rows)

    return compare


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near duplicates among ``documents (doc_id, text)``.

    Two documents are linked when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` hundredths; a group is everything links reach. Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id of
    the group) and ``kept`` (true for the document that names the group).

    Each document keeps its ``RETAINED`` smallest shingle hashes. Documents with equal sets
    become one class at once. Inverted lists of retained values bring classes together; a
    value that many classes share lists only the classes with so many such values that these can
    make them similar, so a licence line or a quoted passage does not pair the documents around it. Lists with
    the same first member form one group, which is compared in blocks on full shingle sets,
    and only the edges that join components leave a task. Two similar documents fail to meet
    in any list with a probability below 0.0001.

    Null and empty texts have no shingles and are linked with nothing. Rows without doc_id
    take part only as copies of others. Repeated rows get equal results.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = texts.mapInArrow(
        _sketches(width),
        "doc_id bigint, n_shingles bigint, set_sum bigint, set_xor bigint, sketch array<bigint>").checkpoint()
    identity = ["n_shingles", "set_sum", "set_xor"]
    classes = (sketches.where("n_shingles > 0").groupBy(*identity)
               .agg(F.min("doc_id").alias("member"), F.first("sketch").alias("sketch")))
    classes = classes.checkpoint()
    members = _groups(classes, percent)
    blocks = F.ceil(F.greatest(F.col("group_size") / BLOCK, F.col("group_shingles") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("member"), blocks).cast("int")
    others = F.when(blocks == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), blocks - 1), own))
    edges = (members.join(texts.withColumnRenamed("doc_id", "member"), "member")
             .withColumn("own", own).withColumn("other", F.explode(others))
             .select("leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "member", "text", "n_shingles", "set_sum")
             .repartition("leader", "low", "high").sortWithinPartitions("leader", "low", "high")
             .mapInArrow(_compare(width, percent), "a bigint, b bigint"))
    found = connected_components(edges)
    named = (classes.select(*identity, "member").join(found, F.col("member") == F.col("node"), "left")
             .select(*identity, F.coalesce("component", "member").alias("component_id")))
    return (sketches.select("doc_id", *identity).join(named, identity, "left")
            .withColumn("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def least_common(percent: int) -> int:
    """Common values, of ``RETAINED``, from which on common values index a document.

    Where all that two similar documents share is common, at least ``percent`` hundredths of
    each one's shingles are; the retained ones are a sample of these.
    """
    share, below = percent / 100, 0.0
    for n in range(RETAINED):
        below += math.comb(RETAINED, n) * share**n * (1 - share) ** (RETAINED - n)
        if below > MISSED:
            return n
    return RETAINED


def _groups(classes: DataFrame, percent: int) -> DataFrame:
    """Classes to compare: ``(leader, group_size, group_shingles, member, n_shingles, set_sum)``."""
    retained = (classes.where("member IS NOT NULL")
                .select("member", F.size("sketch").alias("n_retained"), F.posexplode("sketch").alias("at", "value")))
    lists = retained.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    before = Window.partitionBy("member").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    common = (F.col("holders") > COMMON_ABOVE).cast("int")
    indexed = (retained.join(lists, "value")
               .withColumn("common", common)
               .withColumn("common_before", F.coalesce(F.sum("common").over(before), F.lit(0)))
               .withColumn("n_common", F.sum("common").over(Window.partitionBy("member")))
               .where((F.col("common") == 0) & (F.col("at") - F.col("common_before") < INDEXED)
                      | (F.col("common") == 1) & (F.col("common_before") < INDEXED)
                      & (F.col("n_common") * RETAINED >= F.col("n_retained") * least_common(percent)))
               .select("value", "member").checkpoint())
    leaders = indexed.groupBy("value").agg(F.min("member").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = (indexed.join(leaders, "value").select("leader", "member").distinct()
               .join(classes.select("member", "n_shingles", "set_sum"), "member").checkpoint())
    sizes = members.groupBy("leader").agg(F.count("*").alias("group_size"), F.sum("n_shingles").alias("group_shingles"))
    return members.join(sizes, "leader")


def without_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group of near duplicates, all columns kept.

    Of repeated rows with the same doc_id and text, one stays. Documents without doc_id take
    part like others, under an id made from their text.
    """
    own_id = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    kept = (near_duplicates(documents.select(own_id.alias("doc_id"), "text"), width, percent).where("kept")
            .select(F.col("doc_id").alias("id")).distinct())
    # Partitioned by id once, for the join and for repeated rows.
    rows = documents.select(own_id.alias("id"), F.md5("text").alias("digest"), F.struct("*").alias("row"))
    return rows.join(kept, "id", "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
