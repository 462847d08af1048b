"""Column functions against plain-Python statements of the same rules, on generated text."""

import math
import struct

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bookflow.functions.casts import lenient_int
from bookflow.functions.text import clean_title, compact_initials, space_initials, trim_ascii_ws
from bookflow.plans.reports import isbn_class

ASCII_WS = " \t\n\r\f\v"
ALPHABET = "abcXYZé.- '\t9\"\\/&;amp"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def py_compact_initials(s):
    if s is None:
        return None
    s = s.strip(ASCII_WS)
    out, i = [], 0
    while i < len(s):
        out.append(s[i])
        if s[i] == "." and i + 1 < len(s) and s[i + 1] in ASCII_WS:
            while i + 1 < len(s) and s[i + 1] in ASCII_WS:
                i += 1
        i += 1
    s = "".join(out).lower()
    res = []
    for j, ch in enumerate(s):
        prev = s[j - 1] if j else None
        boundary = prev is None or not (prev.isalpha() or prev.isdigit() or prev == "'")
        res.append(ch.upper() if boundary else ch)
    return "".join(res)


def py_space_initials(s):
    if s is None:
        return None
    s = s.strip(" ")
    out = []
    for j, ch in enumerate(s):
        out.append(ch)
        if ch == "." and j + 1 < len(s) and s[j + 1] not in ASCII_WS:
            out.append(" ")
    words = "".join(out).lower().split(" ")
    return " ".join(w[:1].upper() + w[1:] for w in words)


def py_clean_title(s):
    if s is None:
        return None
    s = s.replace("\\", "").replace('"', "").replace("&amp;", "&").replace("/", ", ")
    out, prev_ws = [], False
    for ch in s:
        if ch in ASCII_WS:
            if not prev_ws:
                out.append(" ")
            prev_ws = True
        else:
            out.append(ch)
            prev_ws = False
    return "".join(out).strip(" ")


@SETTINGS
@given(values=texts)
def test_compact_initials(spark, values):
    assert _apply(spark, values, compact_initials) == [py_compact_initials(v) for v in values]


@SETTINGS
@given(values=texts)
def test_space_initials(spark, values):
    assert _apply(spark, values, space_initials) == [py_space_initials(v) for v in values]


@SETTINGS
@given(values=texts)
def test_clean_title(spark, values):
    assert _apply(spark, values, clean_title) == [py_clean_title(v) for v in values]


@SETTINGS
@given(values=texts)
def test_trim_ascii_ws(spark, values):
    assert _apply(spark, values, trim_ascii_ws) == [None if v is None else v.strip(ASCII_WS) for v in values]


def py_lenient_int(s):
    try:
        f = struct.unpack("f", struct.pack("f", float(s.strip(ASCII_WS))))[0]
    except (ValueError, AttributeError, OverflowError):
        return None
    if math.isnan(f) or math.isinf(f) or not (-(2**31) <= f < 2**31):
        return None
    return int(f)


numbers = st.lists(st.one_of(
    st.none(), st.integers(-10**10, 10**10).map(str), st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.sampled_from(["nan", "NaN", "inf", "-Infinity", "abc", "", " 41 ", "1e2", "12.9", "34.0", "-3", "230.0"]),
), min_size=1, max_size=40)


@SETTINGS
@given(values=numbers)
def test_lenient_int(spark, values):
    assert _apply(spark, values, lenient_int) == [py_lenient_int(v) for v in values]


def py_isbn_class(s):
    if s is None:
        return "invalid"
    if len(s) == 10 and s[:9].isascii() and s[:9].isdigit() and (s[9].isdigit() and s[9].isascii() or s[9] in "Xx"):
        digits = [int(c) for c in s[:9]] + [10 if s[9] in "Xx" else int(s[9])]
        if sum((10 - i) * d for i, d in enumerate(digits)) % 11 == 0:
            return "isbn10"
    if len(s) == 13 and s.isascii() and s.isdigit() and s[:3] in ("978", "979"):
        if sum(int(c) * (1 if i % 2 == 0 else 3) for i, c in enumerate(s)) % 10 == 0:
            return "isbn13"
    return "invalid"


isbns = st.lists(st.one_of(
    st.none(), st.text(alphabet="0123456789Xx-", min_size=9, max_size=14),
    st.sampled_from(["0306406152", "030640615X", "080442957X", "9780306406157", "9790306406156", "978-0306406157"]),
), min_size=1, max_size=40)


@SETTINGS
@given(values=isbns)
def test_isbn_class(spark, values):
    assert _apply(spark, values, isbn_class) == [py_isbn_class(v) for v in values]


@pytest.mark.parametrize("title,expected", [("Tides Vol.2", "Series/Volume"), ("Tides Vol. 2", "Standard Format"),
                                            ("Book One", "Series/Volume"), ("Bookshelf", "Standard Format"),
                                            ("The Collection", "Collection/Anthology"), ("2nd Edition", "Special Edition"),
                                            ("Part II", "Series/Volume"), ("Partners", "Standard Format"), (None, "Standard Format")])
def test_book_format_words(spark, title, expected):
    from bookflow.functions.bands import book_format

    assert _apply(spark, [title], book_format) == [expected]
