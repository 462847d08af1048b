"""Benchmark passages in documents, found by winnowing.

Each window of words is represented by the smallest hash among its shorter word sequences
(grams). Equal windows have equal representatives, so a shared span as long as a window always
meets in one, while neighbouring windows mostly share theirs and few hashes are joined.
Windows that meet are then compared by their words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookflow.config import checkpoint_root

# Words of one hashed gram.
GRAM = 5
# ASCII characters other than letters and digits; all others belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def word_list(text: Column) -> Column:
    """Words of a text, A-Z in lower case; null has none."""
    plain = F.octet_length(text) == F.length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, SEPARATORS), ""), F.array().cast("array<string>"))


def _places(size: Column) -> Column:
    """0 to ``size`` - 1."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))


def fingerprints(words: Column, length: int) -> Column:
    """``(length, start, hash)`` for the windows of ``length`` words of an array of words.

    Runs of neighbouring windows with the same smallest gram are given once, by their first
    window, but at least once in as many windows as one gram can represent.
    """
    gram = min(GRAM, length)
    reach = length - gram + 1

    def smallest(grams: Column) -> Column:
        return F.transform(_places(F.size(grams) - reach + 1), lambda i: F.array_min(F.slice(grams, i + 1, reach)))

    def runs(least: Column) -> Column:
        new = F.filter(_places(F.size(least)), lambda i: (i % reach == 0) | (F.get(least, i) != F.get(least, i - 1)))
        return F.transform(new, lambda i: F.struct(F.lit(length).alias("length"), i.alias("start"), F.get(least, i).alias("hash")))

    def grams(hashes: Column) -> Column:
        return F.transform(_places(F.size(hashes) - gram + 1), lambda i: F.xxhash64(F.slice(hashes, i + 1, gram)))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    found = _bind(hashes, grams)
    return _bind(found if reach == 1 else _bind(found, smallest), runs)


def _windows(words: Column, starts: Column) -> Column:
    """``(length, start, words)`` for the windows of the given ``(length, start)``."""
    return F.transform(starts, lambda s: F.struct(
        s["length"].alias("length"), s["start"].alias("start"), F.array_join(F.slice(words, s["start"] + 1, s["length"]), " ").alias("window")))


def benchmark_windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``(item_id, length, start, window)`` for every window of ``benchmark (item_id, text)``.

    An item with fewer than ``length`` words, but not none, is one window.
    """
    items = benchmark.select("item_id", word_list(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(length))
    starts = F.transform(_places(F.size("words") - size + 1), lambda i: F.struct(size.alias("length"), i.alias("start")))
    return items.select("item_id", F.explode(_windows(F.col("words"), starts)).alias("w")).select("item_id", "w.*")


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Words of ``documents (doc_id, text)`` that lie in passages of ``benchmark (item_id, text)``.

    A passage is a window of ``length`` consecutive words of an item, or a whole shorter item.
    Returns per input row ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of any
    passage) and ``items`` (sorted distinct ids of the items whose passages occur).

    Texts without words, null included, have no hits, and such items no passages. Passages of
    items without id count for ``n_hit`` but are not named. Rows with equal doc_id and text get
    equal results; documents without doc_id are told apart by their text. Other columns are ignored.

    The hashes of all documents meet those of the benchmark; only the documents where some agree are
    read again to compare words. Spark broadcasts the benchmark's side while it is small.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", "text", F.md5("text").alias("digest"))
    windows = benchmark_windows(benchmark, length).checkpoint()
    # At most one short length for each number of words below ``length``.
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    if not lengths:
        lengths = [length]
    marks = (windows.select("length", F.explode(_by_length(F.split("window", " "), lengths)).alias("mark"))
             .where("mark.length = length").select("mark.length", "mark.hash").distinct())
    met = (texts.select("doc_id", "digest", F.explode(_by_length(word_list(F.col("text")), lengths)).alias("mark"))
           .select("doc_id", "digest", "mark.*").join(marks, ["length", "hash"], "left_semi")
           .groupBy("doc_id", "digest").agg(F.collect_set(F.struct("length", "start")).alias("runs")).checkpoint())

    # A run stands for as many windows as one gram can represent.
    def represented(run: Column, words: Column) -> Column:
        reach = run["length"] - F.least(run["length"], F.lit(GRAM)) + 1
        last = F.least(run["start"] + reach, F.size(words) - run["length"] + 1) - 1
        return F.transform(F.sequence(run["start"], last), lambda i: F.struct(run["length"].alias("length"), i.alias("start")))

    def candidates(words: Column) -> Column:
        return _windows(words, F.array_distinct(F.flatten(F.transform("runs", lambda run: represented(run, words)))))

    same = F.col("doc_id").eqNullSafe(F.col("met_id")) & (F.col("digest") == F.col("met_digest"))
    near = (texts.join(met.withColumnsRenamed({"doc_id": "met_id", "digest": "met_digest"}), same)
            .select("doc_id", "digest", F.explode(_bind(word_list(F.col("text")), candidates)).alias("w"))
            .select("doc_id", "digest", "w.*"))
    passages = windows.groupBy("length", "window").agg(F.collect_set("item_id").alias("items"))
    hits = (near.join(passages, ["length", "window"])
            .groupBy(F.col("doc_id").alias("hit_id"), F.col("digest").alias("hit_digest"))
            .agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("hit_id", "hit_digest", _covered(F.col("spans")).alias("n_hit"), "items"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("digest") == F.col("hit_digest"))
    return (texts.select("doc_id", "digest", F.size(word_list(F.col("text"))).cast("bigint").alias("n_words"))
            .join(hits, same, "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items")))


def _by_length(words: Column, lengths: list[int]) -> Column:
    return _bind(words, lambda w: F.concat(*[fingerprints(w, n) for n in lengths]))


def _covered(spans: Column) -> Column:
    """Places that sorted ``(start, length)`` spans cover."""
    def add(done: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(end - F.greatest(span["start"], done["end"]), F.lit(0))
        return F.struct((done["covered"] + new).alias("covered"), F.greatest(end, done["end"]).alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end")), add, lambda done: done["covered"])
