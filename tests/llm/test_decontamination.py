"""Benchmark passages in documents, against a comparison of every window with every passage."""

import random
import re

import pytest
from pyspark.sql import functions as F

from bookflow.llm import decontamination

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS, ITEMS = "doc_id bigint, text string, items string", "item_id bigint, text string, n_hit string"


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def _expected(text, items, length):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        size = min(length, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == item[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(item_id)
    return len(words), len(hit), tuple(sorted(found - {None}))


def _tables(seed):
    """Made-up texts of few words, so that passages overlap, repeat and end early."""
    rng = random.Random(seed)
    few, many = ["a", "B", "é", "É", "x1"], [f"w{i}" for i in range(300)]
    ends = [" ", ", ", "\n", "-", "\x7f", "... "]

    def text(n, words=many):
        return "".join(rng.choice(words) + rng.choice(ends) for _ in range(n))

    items = [text(n) for n in (60, 25, 12, 11, 10, 9, 7, 5, 3)] + [text(12, few), "a " * 14, "", None, "?!", "w1"]
    items.append(items[0])
    docs = [None, "", " . ", "a", "A a", "a " * 40, text(400), text(60, few), text(300, few)]
    for _ in range(60):
        item = _words(rng.choice(items))
        a, b = sorted((rng.randint(0, len(item)), rng.randint(0, len(item))))
        docs.append(text(rng.choice([0, 3, 30])) + " ".join(item[a:b]).upper().replace("É", "é") + " " + text(rng.choice([0, 20])))
    return docs, items


@pytest.mark.parametrize("length", [10, 6, 3])
def test_hits_match_a_comparison_of_all_windows(spark, length):
    docs, items = _tables(length)
    docs = [(None if i in (5, 6) else i, t, "own column") for i, t in enumerate(docs)]
    docs += docs[6:9] + [(7, "another text with the same id", None)]
    items = [(None if i == 1 else i, t, "own column") for i, t in enumerate(items)]
    if length == 3:
        items = [i for i in items if i[1] != "w1"]
    got = decontamination.benchmark_overlap(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), length).collect()
    expected = [(i, *_expected(t, [item[:2] for item in items], length)) for i, t, _ in docs]
    assert sorted(map(str, ((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got))) == sorted(map(str, expected))


def test_few_hashes_represent_long_texts(spark):
    text = " ".join(f"w{i}" for i in range(7000))
    found = decontamination.fingerprints(decontamination.word_list(F.lit(text)), 10)
    assert len(spark.range(1).select(found).first()[0]) < 0.5 * 7000


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two", None)], DOCS)
    none = spark.createDataFrame([], ITEMS)
    assert [tuple(r) for r in decontamination.benchmark_overlap(docs, none).collect()] == [(1, 2, 0, [])]
    assert decontamination.benchmark_overlap(docs.limit(0), none).collect() == []
