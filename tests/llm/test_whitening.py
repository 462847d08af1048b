"""Whitened vectors against numpy on all rows at once."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookflow.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, whitened string"


def _rows():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 6)) @ np.diag([2, 1.5, 1, 0.7, 0.4, 0.2]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    rows = [(i, [float(v) for v in r], "own column") for i, r in enumerate(base)]
    rows += [(1000 + i, rows[7][1], None) for i in range(150)]  # one vector holds a third of the rows
    rows += [(7, rows[7][1], None), (None, rows[3][1], None), (2000, [v + 1e-6 for v in rows[8][1]], None)]
    left_out = [None, [None] * 6, [1.0, math.nan] + [0.0] * 4, [math.inf] + [0.0] * 5, []]
    return rows, [(3000 + i, v, None) for i, v in enumerate(left_out)]


def _expected(rows, by_copies):
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(np.int64)
    distinct, owner, copies = np.unique(x, axis=0, return_inverse=True, return_counts=True)
    weights = copies if by_copies else np.ones(len(distinct), np.int64)
    n, sums = int(weights.sum()), weights @ distinct
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True, fweights=weights))
    whitened = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    return n, ((n * x - sums) ** 2).sum(axis=1), whitened, values[::-1][:4] / values.sum()


def _run(spark, rows, **settings):
    df = spark.createDataFrame(rows, SCHEMA).select("*", whitening.fixed_point(F.col("embedding")).alias("vector"))
    return whitening.whitened(df, **settings)


@pytest.mark.parametrize("by_copies", [False, True])
def test_projections_match_numpy(spark, by_copies):
    rows, left_out = _rows()
    n, deviation, whitened, explained = _expected(rows, by_copies)
    got = _run(spark, rows + left_out, by_copies=by_copies).collect()
    assert len(got) == 4 * len(rows)
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    for component in range(4):
        part = [r for r in got if r.component == component + 1]
        assert part[0].explained == pytest.approx(explained[component])
        sign = np.sign(whitened[0, component]) * np.sign(next(r.whitened for r in part if r.vec_id == 0))
        expected = sorted((str(r[0]), int(d), sign * w) for r, d, w in zip(rows, deviation, whitened[:, component]))
        for have, want in zip(sorted((str(r.vec_id), r.deviation, r.whitened) for r in part), expected, strict=True):
            assert have[:2] == want[:2] and have[2] == pytest.approx(want[2], abs=1e-9)


def test_vectors_without_variance_or_of_other_lengths_have_rows(spark):
    rows = [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None), (3, [1.0], None), (4, [3.0], None), (5, [1e30, 0.0, 0.0], None), (6, [0.0, 1.0, 0.0], None)]
    got = {(r.vec_id, r.component): r for r in _run(spark, rows).collect()}
    assert sorted(got) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (4, 1), *((i, c) for i in (5, 6) for c in (1, 2, 3))]
    assert got[1, 1].whitened is None and got[1, 1].deviation == 0
    assert abs(got[3, 1].whitened) == pytest.approx(1) and got[3, 1].explained == pytest.approx(1)
    assert got[5, 1].deviation is None


def test_empty_table(spark):
    assert _run(spark, []).collect() == []
