"""Training texts with the middle at the end, against a regular expression and plain string cuts."""

import hashlib
import random
import re

import numpy as np
import pytest

from bookflow.llm import fill_middle, words

UNITS = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, output string"


def _expected(doc_id, text, seed=42, percent=50, suffix_first=80):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= percent:
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    rng = random.Random(3)
    made = [None, "", " ", "a", " a", "a ", "\t\n\x0b\x0c\r ", "<P>", "x <S> y", "a < P>", "ends<", "P> begins", "é \x1f\x85　 ü", "\x00 \x08\x0e\x21"]
    alphabet = list(" \t\n\x0d\x08\x0e\x1f!aZ0é中😀<>PSM")
    made += ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(400)]
    made.append(" ".join(rng.choices(["word", "é", "中文", "\n"], k=100_000)))
    return made


@pytest.mark.parametrize("settings", [{}, {"seed": 7, "percent": 100, "suffix_first": 50}])
def test_texts_are_cut_as_a_regular_expression_would(spark, settings):
    rows = [(None if i == 20 else i, t, "own column") for i, t in enumerate(_texts())]
    rows += rows[:3]
    got = fill_middle.fill_in_middle(spark.createDataFrame(rows, SCHEMA), **settings)
    got = got.withColumn("restored", fill_middle.restored(got["output"], got["form"])).collect()
    key = str
    assert sorted(((r[0], *r[1:6]) for r in got), key=key) == sorted(((i, *_expected(i, t, **settings)) for i, t, _ in rows), key=key)
    assert sorted(r.restored for r in got) == sorted(t or "" for _, t, _ in rows)
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_slices_of_a_batch_do_not_change_the_cuts(spark, monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 50)
    rows = [(i, t, None) for i, t in enumerate(_texts()[:200])]
    got = fill_middle.fill_in_middle(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert [(r[0], *r[1:6]) for r in got] == [(i, *_expected(i, t)) for i, t, _ in rows]


def test_marks_are_counted_and_found():
    data = np.frombuffer(b"one two  three\n\nfour ", np.uint8)
    marked = fill_middle.MarkedBytes(fill_middle.unit_ends(data))
    places = np.array([2, 6, 13, 19, 20])
    assert marked.select(np.arange(1, 6)).tolist() == places.tolist()
    assert marked.rank(places).tolist() == [0, 1, 2, 3, 4]


def test_empty_table(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []
