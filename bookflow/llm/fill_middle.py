"""Fill-in-the-middle training texts: a text's middle moves to its end, behind markers.

Cuts fall between units, a unit being a word with the white space before it. Their places are
found in the UTF-8 bytes, eight at a time: arithmetic on 64-bit words marks the bytes that end a
unit, counts of marks lead to the word that holds a wanted one, and its byte follows from the
counts inside that word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookflow.llm.words import buffers, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_ONES = np.uint64(0x0101010101010101)
_HIGH = _ONES << np.uint64(7)
_LOW7 = ~_HIGH


def _spaces(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that is 0x20 or 0x09 to 0x0D, for words of eight bytes."""
    low = words & _LOW7
    other_than_space = (low ^ (_ONES * np.uint64(0x20))) + _LOW7
    control = (low + _ONES * np.uint64(0x80 - 0x09)) & ~(low + _ONES * np.uint64(0x80 - 0x0E))
    return (control | ~other_than_space) & ~words & _HIGH


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Words of eight bytes with the top bit set in each byte of ``data`` that ends a unit.

    That is a byte of a word before white space, and the last byte. The result has at least one
    byte more than ``data``.
    """
    words = np.full(len(data) // 8 + 1, _ONES * np.uint64(0x20))
    words.view(np.uint8)[:len(data)] = data
    spaces = _spaces(words)
    following = spaces >> np.uint64(8)
    following[:-1] |= spaces[1:] << np.uint64(56)
    following[-1] |= np.uint64(1 << 63)
    ends = following & ~spaces & _HIGH
    if len(data):
        ends.view(np.uint8)[len(data) - 1] = 0x80
    return ends


class MarkedBytes:
    """Counts marked bytes before a place and finds the place of a wanted mark."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def rank(self, place: np.ndarray) -> np.ndarray:
        """Marks before each place."""
        word, byte = place >> 3, (place & 7).astype(np.uint64)
        inside = self.marks[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return self.before[word] + np.bitwise_count(inside)

    def select(self, number: np.ndarray) -> np.ndarray:
        """Place of each mark by its number, the first being 1."""
        word = np.searchsorted(self.before, number) - 1
        rest = (number - self.before[word]).astype(np.uint64)
        # Byte i of the product counts the marks in bytes 0 to i.
        counts = (self.marks[word] >> np.uint64(7)) * _ONES
        reached = ((counts | _HIGH) - rest * _ONES) & _HIGH
        return word * 8 + 8 - np.bitwise_count(reached)


def _cuts(data: np.ndarray, offsets: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
    first, last = int(offsets[0]), int(offsets[-1])
    starts, stops = offsets[:-1] - first, offsets[1:] - first
    ends = unit_ends(data[first:last])
    # A text's last byte ends a unit whatever follows in the buffer.
    ends.view(np.uint8)[stops[stops > starts] - 1] = 0x80
    marked = MarkedBytes(ends)
    passed = marked.rank(starts)
    n = marked.rank(stops) - passed
    low, high = np.minimum(one % (n + 1), other % (n + 1)), np.maximum(one % (n + 1), other % (n + 1))
    if not last > first:
        return n, np.zeros_like(n), np.zeros_like(n)
    prefix, middle = (np.where(k > 0, marked.select(np.maximum(passed + k, 1)) + 1 - starts, 0) for k in (low, high))
    return n, prefix, middle - prefix


def _unit_cuts(text: Column, one: Column, other: Column) -> Column:
    """Units of a text and the bytes of the parts up to two drawn cuts: (n, prefix, middle)."""

    @F.arrow_udf("struct<n: bigint, prefix: bigint, middle: bigint>")
    def cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, one, other in batches:
            data, offsets = buffers(texts)
            one, other = one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)
            found = [_cuts(data, offsets[a:b + 1], one[a:b], other[a:b]) for a, b in slices(offsets)]
            columns = [np.concatenate(part) for part in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
            yield pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["n", "prefix", "middle"])

    return cuts(text, one, other)


def fill_in_middle(documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Training texts of ``documents (doc_id, text)``, one row each.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (code points,
    null for plain texts) and ``output``. About ``percent`` in a hundred texts are cut at two places
    drawn from a hash of seed and doc_id; of these, ``suffix_first`` in a hundred have the form
    ``spm`` (suffix, prefix, middle) and the others ``psm``. The rest stay ``plain``.

    Null counts as the empty text. Empty texts and those that contain a marker stay plain. Rows
    with equal doc_id and text get equal results, and rows without doc_id are drawn as one id
    of their own. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"h{i + 1}") for i in range(4)]
    text = F.col("text")
    marker = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marker | (F.col("h3") % 100 >= percent), "plain")
            .when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm"))
    data = text.cast("binary")

    def piece(start: Column | int, size: Column | int) -> Column:
        return F.substring(data, F.lit(start) + 1, size).cast("string")

    prefix, middle = F.col("cuts.prefix").cast("int"), F.col("cuts.middle").cast("int")
    parts = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
             .select("doc_id", "text", form.alias("form"), _unit_cuts(text, F.col("h1"), F.col("h2")).alias("cuts"))
             .select("doc_id", "text", "form", "cuts.n", piece(0, prefix).alias("prefix"), piece(prefix, middle).alias("middle"),
                     piece(prefix + middle, F.octet_length("text")).alias("suffix")))
    cut = F.col("form") != "plain"
    output = (F.when(~cut, text)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .otherwise(F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle")))
    return parts.select("doc_id", "n", "form", F.when(cut, F.length("prefix").cast("bigint")).alias("prefix_chars"),
                        F.when(cut, F.length("middle").cast("bigint")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that a training text of the given form was made of."""
    # Texts that contain a marker are never cut, so the markers alone split the output.
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    first, second, last = (F.get(parts, i) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, last, second)).otherwise(F.concat(second, last, first))
