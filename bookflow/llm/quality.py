"""Quality scores of documents from gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookflow.llm.words import buffers, hashed_words, slices

# Bytes counted for each text: the share of each class is a statistic.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'-", b"!", b"?", b"|", b"#$%&*@^~+=<>_\\", b"\n", b" \t", b"()[]{}\"/",
)
STATISTICS = len(BYTE_CLASSES) + 8

# Labelled rows that one fit uses at most, chosen by the hash of their doc_id.
SAMPLE_ROWS = 50_000
TREES, DEPTH, BINS, RATE, LEAF_WEIGHT = 120, 4, 64, 0.1, 5.0


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` numbers per text; all zero for null and empty texts."""
    data, offsets = buffers(texts)
    out = np.zeros((len(texts), STATISTICS), np.float32)
    tables = [np.isin(np.arange(256), list(c)) for c in BYTE_CLASSES] + [np.arange(256) >= 128]
    for first, last in slices(offsets):
        edges = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        size = np.maximum(np.diff(edges), 1)
        rows = out[first:last]
        for i, table in enumerate(tables):
            rows[:, i] = np.diff(np.concatenate([[0], np.cumsum(table[part])])[edges]) / size
        words, counts = hashed_words(data, offsets[first:last + 1])
        at = len(tables)
        rows[:, at] = np.log1p(np.diff(edges))
        rows[:, at + 1] = np.log1p(counts)
        rows[:, at + 2] = size / np.maximum(counts, 1) * (counts > 0)
        start = 0
        for row, n in zip(rows, counts.tolist()):
            if n:
                own = words[start:start + n]
                ordered = np.sort(own)
                runs = np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])))
                row[at + 3] = len(runs) / n
                row[at + 4] = runs.max() / n
                row[at + 5] = (own[1:] == own[:-1]).sum() / n
                row[at + 6] = (np.sort(runs)[-10:]).sum() / n
            start += n
    return out


def with_statistics(documents: DataFrame) -> DataFrame:
    """``(doc_id, statistics)`` for every row of ``documents (doc_id, text)``."""

    @F.arrow_udf("array<float>")
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = text_statistics(batch)
            yield pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), STATISTICS).cast(pa.list_(pa.float32()))

    return documents.select("doc_id", statistics("text").alias("statistics"))


@dataclass
class Trees:
    """Complete binary trees of one depth, flattened: one row per tree, one column per node."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.base)
        trees = np.arange(len(self.feature))
        for at in range(0, len(x), 4096):
            rows = x[at:at + 4096]
            node = np.zeros((len(rows), len(trees)), np.int64)
            for _ in range(DEPTH if len(trees) else 0):
                right = np.take_along_axis(rows, self.feature[trees, node], axis=1) > self.threshold[trees, node]
                node = 2 * node + 1 + right
            total[at:at + 4096] += self.leaf[trees, node - (2 ** DEPTH - 1)].sum(axis=1) if len(trees) else 0
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Trees boosted on the logistic loss with gradients summed in ``BINS`` quantile bins.

    With no rows or one label only, there are no trees and every score is the smoothed share
    of label 1.
    """
    positive, n = float(y.sum()), len(y)
    base = float(np.log((positive + 1) / (n - positive + 1)))
    if positive in (0.0, float(n)):
        none = np.zeros((0, 2 ** DEPTH - 1))
        return Trees(none.astype(np.int64), none, np.zeros((0, 2 ** DEPTH)), base)
    width = x.shape[1]
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])).astype(np.float32) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    flat = binned + np.arange(width) * BINS
    feature = np.zeros((TREES, 2 ** DEPTH - 1), np.int64)
    threshold = np.full((TREES, 2 ** DEPTH - 1), np.inf)
    leaf = np.zeros((TREES, 2 ** DEPTH))
    total = np.full(n, base)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, count = 2 ** level - 1, 2 ** level
            cell = (flat + ((node - first) * width * BINS)[:, None]).ravel()
            shape = (count, width, BINS)
            g = np.bincount(cell, np.repeat(slope, width), count * width * BINS).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell, np.repeat(curve, width), count * width * BINS).reshape(shape).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all ** 2 / (h_all + 1)
            gain[(h < LEAF_WEIGHT) | (h_all - h < LEAF_WEIGHT)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for i, where in enumerate(best.tolist()):
                f, b = divmod(where, BINS)
                if gain[i, f, b] > 1e-9 and b < len(edges[f]):
                    feature[tree, first + i], threshold[tree, first + i] = f, edges[f][b]
            right = x[np.arange(n), feature[tree, node]] > threshold[tree, node]
            node = 2 * node + 1 + right
        node -= 2 ** DEPTH - 1
        leaf[tree] = RATE * np.bincount(node, slope, 2 ** DEPTH) / (np.bincount(node, curve, 2 ** DEPTH) + 1)
        total += leaf[tree, node]
    return Trees(feature, threshold, leaf, base)


def learn_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit trees on ``labelled (doc_id, statistics, quality)``.

    At most ``sample_rows`` rows are used, those with the smallest hash of doc_id; rows
    whose quality is neither 0 nor 1 are left out.
    """
    rows = (labelled.where("quality IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
            .limit(sample_rows).select("statistics", "quality").toArrow())
    x = np.array(rows["statistics"].to_pylist(), np.float32).reshape(-1, STATISTICS)
    return fit_trees(x, rows["quality"].to_numpy().astype(float))


def quality_score(statistics: Column, trees: Trees) -> Column:
    """Score from 0 to 1 of an array column of statistics; higher means label 1 is likelier."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(trees.scores(batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)))

    return score(statistics)
