"""Rating history, near author names, ranks over many rows, and landing that was stopped."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bookflow.operators.ranking import global_rank
from bookflow.plans import audits
from bookflow.sources import sinks


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_author_names_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    names = ["Ann Lee", "ann  lee", "An Lee", "Anne Lee", "Ana Lee", "Nan Lee", "É", "E", "B. C.", "b", "?!", "", None, "José", "Jose", "𝒜b", "b𝒜", "Aab", "Aaab"]
    names += ["".join(rng.choices("abé𝒜", k=rng.randint(1, 5))) for _ in range(150)]
    keys = {}
    for name in filter(None, names):
        key = "".join(c for c in name.lower() if c.isalpha())
        if key:
            keys.setdefault(key, []).append(name)
    expected = sorted((a, b, min(keys[a]), min(keys[b]), len(keys[a]), len(keys[b])) for a in keys for b in keys if a < b and _one_apart(a, b))
    got = audits.author_near_matches(spark.createDataFrame([(n,) for n in names], "author string"))
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 100


def test_ranks_are_consecutive_over_many_partitions(spark):
    rows = spark.range(60_000).select(F.xxhash64("id").alias("value"))
    ranked = global_rank(rows, [F.col("value")], partitions=8).orderBy("value").collect()
    assert [r.grank for r in ranked] == list(range(1, 60_001))


@pytest.mark.parametrize("stop_at", ["second write", "second move"])
def test_landing_that_was_stopped_is_completed(spark, tmp_path, monkeypatch, stop_at):
    good = {"books": spark.range(3), "users": spark.range(5)}
    first = good
    if stop_at == "second write":
        first = {"books": good["books"], "users": spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id"))}
    else:
        move, calls = sinks._move, []
        monkeypatch.setattr(sinks, "_move", lambda *args: calls.append(args) or (move(*args) if len(calls) < 3 else 1 / 0))
    with pytest.raises(Exception):
        sinks.land_if_empty(spark, first, str(tmp_path))
    monkeypatch.undo()
    assert sinks.land_if_empty(spark, good, str(tmp_path)) == (True, 8)
    assert [spark.read.csv(f"{tmp_path}/{n}", header=True).count() for n in good] == [3, 5]
    assert sinks.land_if_empty(spark, good, str(tmp_path)) == (False, 0)
