"""BPE round trips and token counts against the tokenizer libraries on whole texts."""

import os
import random

import numpy as np
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from bookflow.llm import byte_bpe, token_counts

TEXTS = [
    None, "", " ", "\n\n  \t", "Hello world's end, isn't it?", "a  b   c\u00a0 d\u2003e \x1c f", "naïve Ñandú 東京都 🙂🙂 ＡＢＣ",
    "<|endoftext|> in a text<|endoftext|>", "x1y2z3 " * 50, "don't've 's 'll", "0123456789" * 30, "!?" * 40 + "\r\n", "e\u0301 \ufeff",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def _texts():
    rng = random.Random(3)
    pieces = ["the", " ", "  ", "\n", "'s", "é", "7", "42", "!", "-", "word", "東", "<|endoftext|>", "\u00a0", "."]
    return TEXTS + ["".join(rng.choices(pieces, k=200)) for _ in range(60)]


def test_round_trip_equals_the_library(spark, folder, monkeypatch):
    monkeypatch.setattr(byte_bpe, "PART_CHARS", 50)
    monkeypatch.setattr(byte_bpe.parts, "__defaults__", (50,))
    ranks = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame([(i, t) for i, t in enumerate(_texts())], "n int, text string")
    rows = df.withColumn("ids", byte_bpe.encode(F.col("text"))).withColumn("data", byte_bpe.decode(F.col("ids"))).collect()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(r.text or ""), r.text
        assert bytes(r.data) == (r.text or "").encode()


def test_counts_equal_the_library(spark, folder):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(_texts())], "n int, text string")
    for r in df.withColumn("count", token_counts.token_count(F.col("text"))).collect():
        assert r["count"] == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids), r.text


@pytest.mark.parametrize("chunk,overlap", [(40, 4), (64, 16), (100, 1)])
def test_chunks_are_spliced_exactly(folder, chunk, overlap):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def starts_of(part):
        return [start for start, _ in tokenizer.encode(part, add_special_tokens=False).offsets]

    for text in [t for t in _texts() if t] + ["abcdefgh" * 60, "a" * 500 + " b" * 100]:
        got = token_counts.count_in_chunks(text, starts_of, ["<|endoftext|>"], chunk, overlap)
        assert got == len(tokenizer.encode(text, add_special_tokens=False).ids), text


def test_very_long_text(spark, folder):
    text = "A long line, number 12, of a book that's far beyond one chunk. " * 3000
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    row = spark.createDataFrame([(text,)], "text string").select(token_counts.token_count(F.col("text")).alias("n")).first()
    assert row.n == len(tokenizer.encode(text, add_special_tokens=False).ids)
