"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from bookflow.llm import near_dedup
from bookflow.llm.components import connected_components
from bookflow.llm.words import shingle_sets

SCHEMA = "doc_id bigint, text string, component_id string"


def _shingles(text, width):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(fold))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _expected(rows, width, percent):
    sets = {i: _shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[b] = group[a]
                    changed = True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def _corpus():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE two", "é É", "É É", "x " * 40]
    family = rng.choices(words, k=120)
    for _ in range(70):  # copies of copies, each with a few words changed
        family = list(family)
        for _ in range(rng.randint(0, 4)):
            family[rng.randrange(len(family))] = rng.choice(words)
        texts.append(" ".join(family))
    for _ in range(70):  # different texts around one passage
        texts.append(" ".join(rng.choices(words, k=rng.choice([5, 40, 200]))) + "\n" + passage)
    long = " ".join(rng.choices(words, k=30000))
    texts += [long, long + " end", long.upper()]
    rng.shuffle(texts)
    return list(enumerate(texts, start=1))


@pytest.mark.parametrize("width,percent", [(4, 80), (5, 80), (2, 50)])
def test_groups_match_all_pairs(spark, width, percent):
    rows = _corpus()
    df = spark.createDataFrame([(i, t, "kept column") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(df, width, percent).collect()}
    assert got == _expected(rows, width, percent)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    rows = _corpus()
    df = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(df, 4, 80).collect()}
    assert got == _expected(rows, 4, 80)


def test_texts_that_share_only_a_common_passage_meet(spark):
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(100))
    # Few own words keep a text similar to the bare passage, many do not.
    own = [0] + [rng.randint(60, 90) for _ in range(100)] + [400] * 5
    rows = [(i, " ".join([passage, *(f"w{rng.randrange(10**6)}" for _ in range(n))])) for i, n in enumerate(own, start=1)]
    df = spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(df, 4, 50).collect()}
    assert got == _expected(rows, 4, 50)


def test_one_of_each_group_stays(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (3, None, "z"), (None, "solo text", "n"), (4, "", "e")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = near_dedup.without_near_duplicates(df)
    assert out.columns == df.columns
    assert sorted((r.doc_id or 0, r.component_id) for r in out.collect()) == [(0, "n"), (1, "x"), (3, "z"), (4, "e")]


def test_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_text_is_hashed_as_a_whole(monkeypatch):
    from bookflow.llm import words

    text = " ".join(f"word{i % 977}" for i in range(5000))
    whole = list(shingle_sets(pa.array([text, "b"]), 3))
    monkeypatch.setattr(words, "SLICE_BYTES", 1000)
    cut = list(shingle_sets(pa.array([text, "b"]), 3))
    assert len(whole[0]) == 977 and all(np.array_equal(a, b) for a, b in zip(whole, cut))


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}
