"""Document fingerprints from chains of content words that follow common words."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookflow.config import checkpoint_root

# Common words of English, German, French and Spanish that anchor a signature.
COMMON_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "ce", "dans", "des", "du", "elle", "est", "et", "il", "la", "le", "les", "ne", "pour", "que", "qui", "un", "une",
    "como", "con", "de", "del", "el", "en", "es", "las", "los", "no", "para", "por", "se", "su", "y",
)
# Content words in one chain.
CHAIN = 3


def signatures(text: Column, common_words: Sequence[str] = COMMON_WORDS, chain: int = CHAIN) -> Column:
    """Sorted distinct hashes (32 bits, as bigint) of the text's chains.

    A chain is the next ``chain`` content words after an anchor, common words between them
    skipped. Anchors are the common words, the text's start, and the ends of sentences, lines
    and table cells, so texts without any common word have signatures too. Words are runs of
    letters and digits in lower case. Null texts and texts without words have none.
    """
    stop = "\u0001"
    words = F.regexp_replace(F.regexp_replace(F.lower(text), r"[.!?|\n]+", f" {stop} "), rf"[^\p{{L}}\p{{N}}{stop}]+", " ")
    anchors = "|".join([*common_words, stop])
    stretches = F.filter(F.split(F.concat(F.lit(" "), words, F.lit(" ")), f" (?:{anchors})(?= )", -1),
                         lambda s: F.trim(s) != "")

    def spot(all_stretches: Column, at: Column) -> Column:
        words_after = F.array_join(F.slice(all_stretches, at + 1, F.lit(chain)), "")
        return F.pmod(F.xxhash64(F.rtrim(F.substring_index(words_after, " ", chain + 1))), F.lit(1 << 32))

    # Wrapped in an array so that the split runs once and the inner function can refer to its result.
    hashes = F.transform(F.array(stretches), lambda found: F.transform(found, lambda _, at: spot(found, at)))[0]
    return F.coalesce(F.sort_array(F.array_distinct(hashes)), F.array().cast("array<bigint>"))


def fingerprint(signature_set: Column) -> Column:
    """A signature set as text: its hashes in hexadecimal, separated by spaces."""
    return F.array_join(F.transform(signature_set, lambda h: F.hex(h)), " ")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, 0 where it cannot reach ``least``.

    The ratio of the set sizes bounds the similarity, so pairs of too different lengths are
    not intersected. Two empty sets are alike.
    """
    low, high = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (F.when(high == 0, 1.0).when((low == 0) | (low < least * high), 0.0)
            .otherwise(shared / (low + high - shared)))


def similar_documents(documents: DataFrame, threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """All pairs among ``documents (doc_id, text)`` whose signature sets are alike by ``threshold`` or more.

    Returns classes and links. Classes ``(doc_id, class_id)`` have a row per input row; documents
    with equal signature sets share a class. Links ``(class_a, class_b, likeness)`` name every
    pair of different classes with a Jaccard similarity of at least ``threshold`` (above 0, up to
    1) once, the smaller set first.

    Sets are dealt into partitions by length, so wide that similar sets lie in the same or in
    neighbouring ones. Two similar sets share one of their rarest signatures, as many of each as
    the threshold lets differ and one more; only sets that meet in such a signature are compared.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    checkpoint_root(documents.sparkSession)
    # Bounds give way by this much, so that rounding excludes no pair.
    slack = 1e-9
    sets = documents.select("doc_id", signatures(F.col("text")).alias("signatures"))
    sets = sets.withColumn("class_id", F.md5(fingerprint(F.col("signatures")))).checkpoint()
    distinct = sets.groupBy("class_id").agg(F.first("signatures").alias("signatures")).checkpoint()

    held = distinct.select("class_id", F.size("signatures").alias("length"), F.explode("signatures").alias("signature"))
    holders = held.groupBy("signature").agg(F.count("*").alias("holders"))
    rarest = Window.partitionBy("class_id").orderBy("holders", "signature")
    step = -math.log(min(threshold, 0.99)) * (1 + slack)
    index = (held.join(holders, "signature").withColumn("at", F.row_number().over(rarest))
             .where((F.col("at") <= F.col("length") - F.ceil(F.col("length") * threshold - slack) + 1) & (F.col("holders") > 1))
             .select("signature", F.floor(F.log("length") / step).alias("part"), "class_id", "length", "at").checkpoint())
    a = index.select("signature", F.explode(F.array("part", F.col("part") + 1)).alias("part"), F.col("class_id").alias("class_a"),
                     F.col("length").alias("length_a"), F.col("at").alias("at_a"))
    b = index.withColumnsRenamed({"class_id": "class_b", "length": "length_b", "at": "at_b"})
    # At the first signature that two sets share, what follows it bounds their overlap.
    overlap = F.least(F.col("length_a") - F.col("at_a"), F.col("length_b") - F.col("at_b")) + 1
    met = (a.join(b, ["part", "signature"])
           .where((F.struct("length_a", "class_a") < F.struct("length_b", "class_b"))
                  & (F.col("length_a") >= F.col("length_b") * threshold - slack)
                  & (overlap >= (F.col("length_a") + F.col("length_b")) * (threshold / (1 + threshold)) - slack))
           .select("class_a", "class_b").distinct())
    links = (met.join(distinct.select(F.col("class_id").alias("class_a"), F.col("signatures").alias("set_a")), "class_a")
             .join(distinct.select(F.col("class_id").alias("class_b"), F.col("signatures").alias("set_b")), "class_b")
             .select("class_a", "class_b", likeness(F.col("set_a"), F.col("set_b"), threshold - slack).alias("likeness"))
             .where(F.col("likeness") >= threshold))
    return sets.select("doc_id", "class_id"), links
