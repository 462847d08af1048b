"""Language identification by character language models, one per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookflow.llm.words import mix

# Symbols: 0 for anything but letters, 1-26 for a-z, the rest shared by all other letters.
SYMBOLS = 128
DISCOUNT = 0.75
# A text is rejected when its surprise per letter lies so many deviations above its language's mean.
REJECT_ABOVE = 5.0
# Runs of letters that vary independently count up to this length towards that deviation.
INDEPENDENT = 25
# Characters processed at once in a task.
SLICE_CHARS = 1 << 18


def symbol_table() -> np.ndarray:
    """The symbol of every code point; upper and lower case share one."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = ord(c.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low * 40503 % (SYMBOLS - 27)
    return table


def trigram_codes(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all symbol trigrams and, for each text, where its own begin.

    Runs of other characters count as one gap; each text has a gap before and after it.
    """
    joined = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    symbols = table[joined]
    gap = symbols == 0
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    place = np.concatenate([[0], np.cumsum(keep)])
    symbols = symbols[keep].astype(np.int32)
    first = place[starts[:-1]]
    padded = np.concatenate([[0, 0], symbols])
    codes = (padded[:-2] * SYMBOLS + padded[1:-1]) * SYMBOLS + padded[2:]
    inside = first[first < len(codes)]
    codes[inside] = codes[inside] % SYMBOLS
    second = inside + 1
    second = second[second < len(codes)]
    codes[second] %= SYMBOLS * SYMBOLS
    return codes, np.append(first, len(codes))


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``SLICE_CHARS`` characters; null is empty."""
    part, size = [], 0
    for value in texts:
        part.append(value.as_py() or "")
        size += len(part[-1]) + 1
        if size > SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


@dataclass
class LanguageModel:
    """Interpolated Kneser-Ney trigram model: sorted hashes with log probabilities.

    ``levels`` holds, from trigrams down to bigrams, the hashes and log probabilities of the
    seen sequences and the hashes and log back-off weights of their contexts.
    """

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    letters: np.ndarray
    mean: float
    deviation: float

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each trigram's last symbol after the two before it."""
        total = np.zeros(len(codes))
        open_ = np.arange(len(codes))
        for level, (seen, values, contexts, weights) in enumerate(self.levels):
            here = codes[open_] % SYMBOLS ** (3 - level)
            at, found = _find(seen, _hash(here))
            total[open_[found]] += values[at[found]]
            open_, here = open_[~found], here[~found]
            at, known = _find(contexts, _hash(here // SYMBOLS))
            total[open_[known]] += weights[at[known]]
        total[open_] += self.letters[codes[open_] % SYMBOLS]
        return total


def _hash(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


def _find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return at, ordered[at] == wanted


def fit(codes: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """The model of one language from its distinct trigram codes and their counts."""
    tables = [(codes, counts.astype(float))]
    for level in (2, 1):
        short = tables[-1][0] % SYMBOLS ** level
        tables.append(np.unique(short, return_counts=True))
    letters = np.full(SYMBOLS, 1.0 / SYMBOLS)
    seen, kinds = tables[2]
    letters *= DISCOUNT * len(seen) / kinds.sum()
    letters[seen] += (kinds - DISCOUNT).clip(0) / kinds.sum()
    levels: list = []
    below = None
    for seen, times in tables[1::-1]:
        context, place = np.unique(seen // SYMBOLS, return_inverse=True)
        total = np.bincount(place, times)
        weight = DISCOUNT * np.bincount(place) / total
        if below is None:
            rest = letters[seen % SYMBOLS]
        else:
            rest = below[1][np.searchsorted(below[0], seen % SYMBOLS ** 2)]
        share = (times - DISCOUNT).clip(0) / total[place] + weight[place] * rest
        below = (seen, share)
        by_seen, by_context = np.argsort(_hash(seen)), np.argsort(_hash(context))
        levels.insert(0, (_hash(seen)[by_seen], np.log(share)[by_seen],
                          _hash(context)[by_context], np.log(weight)[by_context]))
    surprise = -np.log(below[1])
    mean = float(np.average(surprise, weights=counts))
    return LanguageModel(levels, np.log(letters), mean,
                         float(np.sqrt(np.average((surprise - mean) ** 2, weights=counts))))


def learn_languages(documents: DataFrame) -> dict[str, LanguageModel]:
    """One model for each value of ``lang`` from all rows of ``documents (text, lang)``.

    Spark counts the trigrams of the whole texts. The driver receives one row per language
    and distinct trigram, of which a language has ``SYMBOLS ** 3`` at most and some
    ten thousand in practice. Rows without lang or without letters teach nothing.
    """
    table = symbol_table()
    schema = "lang string, code int, times bigint"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pandas()
            for lang, rows in langs.groupby(langs).groups.items():
                times = np.zeros(SYMBOLS ** 3, np.int64)
                for part in _slices(batch.column(1).take(pa.array(rows.to_numpy()))):
                    seen, counts = np.unique(trigram_codes(part, table)[0], return_counts=True)
                    times[seen] += counts
                times[0] = 0
                codes = np.flatnonzero(times)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int32)), pa.array(times[codes])],
                    names=["lang", "code", "times"])

    rows = (documents.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
            .mapInArrow(count, schema).groupBy("lang", "code").agg(F.sum("times").alias("times")).toPandas())
    return {lang: fit(own["code"].to_numpy(np.int64), own["times"].to_numpy())
            for lang, own in rows.sort_values("code").groupby("lang")}


def identify(text: Column, models: dict[str, LanguageModel]) -> Column:
    """``struct(lang, score, accepted)`` for a string column.

    ``lang`` has the lowest cross-entropy per letter, the first in code-point order on ties;
    it is ``und``, with score 0 and not accepted, for null texts, texts without a letter and
    when no language was learned. ``score`` is its share of the likelihood per letter, tempered by
    length. ``accepted`` is false where the text surprises even its best model far more than
    that language's own text does: probably a language that was not learned.
    """
    names = sorted(models)
    table = symbol_table()
    mean = np.array([models[n].mean for n in names])
    spread = np.array([models[n].deviation for n in names])

    @F.arrow_udf("struct<lang: string, score: double, accepted: boolean>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place = np.zeros(SYMBOLS ** 3, np.int32)
        for batch in batches:
            out = [_judge(part, place) for part in _slices(batch)]
            found = pd.concat(out) if out else pd.DataFrame({"lang": [], "score": [], "accepted": []})
            yield pa.StructArray.from_arrays(
                [pa.array(found["lang"], pa.string()), pa.array(found["score"], pa.float64()),
                 pa.array(found["accepted"], pa.bool_())], names=["lang", "score", "accepted"])

    def _judge(texts: list[str], place: np.ndarray) -> pd.DataFrame:
        codes, edges = trigram_codes(texts, table)
        size = np.diff(edges)
        letters = np.add.reduceat(np.append(codes % SYMBOLS > 0, False), edges[:-1], dtype=np.int64) * (size > 0)
        known = (letters > 0) & (len(names) > 0)
        lang = np.full(len(texts), "und", object)
        score, accepted = np.zeros(len(texts)), np.zeros(len(texts), bool)
        if known.any():
            distinct = np.unique(codes)
            place[distinct] = np.arange(len(distinct))
            at = place[codes]
            cross = np.stack([
                np.add.reduceat(np.append(-models[n].log_probabilities(distinct)[at], 0.0), edges[:-1]) for n in names])
            cross = cross[:, known] / size[known]
            best = cross.argmin(axis=0)
            low = cross.min(axis=0)
            run = np.minimum(size[known], INDEPENDENT)
            lang[known] = np.array(names, object)[best]
            score[known] = 1 / np.exp((low - cross) * run).sum(axis=0)
            accepted[known] = low <= mean[best] + REJECT_ABOVE * spread[best] / np.sqrt(run)
        return pd.DataFrame({"lang": lang, "score": score, "accepted": accepted})

    return judge(text)
