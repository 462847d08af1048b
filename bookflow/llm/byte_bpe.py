"""Byte-level BPE encoding and decoding with a rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from bookflow.llm.workers import per_worker

# Pre-split pattern the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters with the Unicode property White_Space, as a regex class.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Longer texts are encoded in parts of about this many characters.
PART_CHARS = 200_000

_EDGE = re.compile(f"[^{WHITE_SPACE}][{WHITE_SPACE}]")


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` cut where a white-space character follows another character.

    No match of ``PATTERN`` spans such a place or depends on what lies beyond it, so the
    parts encode to the same ids as the whole.
    """
    at = 0
    while len(text) - at > size:
        edge = _EDGE.search(text, at + size)
        if edge is None:
            break
        yield text[at:edge.end() - 1]
        at = edge.end() - 1
    yield text[at:]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _ranks(path: str | None) -> tuple[dict[bytes, int], str]:
    """The ranks of a file, by default one of the folder ``TOKENIZER_DIR``, and a name for them."""
    ranks = read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return ranks, hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()


def encode(text: Column, ranks_path: str | None = None, pattern: str = PATTERN) -> Column:
    """Token ids of a string column as little-endian unsigned 32-bit integers (binary).

    Special-token strings count as ordinary text. Null and empty texts give an empty value.
    """
    ranks, name = _ranks(ranks_path)

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken

        encoding = per_worker(f"encoding_{name}_{pattern}", lambda: tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}))
        for batch in batches:
            yield pa.array((b"".join(np.array(encoding.encode_ordinary(part), "<u4").tobytes()
                                     for part in parts(value.as_py() or "")) for value in batch), pa.binary())

    return ids(text)


def encode_checked(text: Column, ranks_path: str | None = None, pattern: str = PATTERN) -> Column:
    """``struct(ids, exact)``: the ids of ``encode``, and whether they decode to the text.

    Both are found in one pass, so the ids need not travel back to a worker.
    """
    ranks, name = _ranks(ranks_path)

    @F.arrow_udf("struct<ids: binary, exact: boolean>")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken

        encoding = per_worker(f"encoding_{name}_{pattern}", lambda: tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}))
        for batch in batches:
            ids, exact = [], []
            for value in batch:
                found = [(part, encoding.encode_ordinary(part)) for part in parts(value.as_py() or "")]
                ids.append(b"".join(np.array(own, "<u4").tobytes() for _, own in found))
                exact.append(all(encoding.decode_bytes(own) == part.encode() for part, own in found))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(exact, pa.bool_())], names=["ids", "exact"])

    return checked(text)


def decode(ids: Column, ranks_path: str | None = None) -> Column:
    """The bytes that the ids of ``encode`` stand for. Null gives an empty value."""
    ranks, name = _ranks(ranks_path)

    @F.arrow_udf("binary")
    def data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = per_worker(f"tokens_{name}", lambda: {rank: token for token, rank in ranks.items()})
        for batch in batches:
            yield pa.array((b"".join(map(tokens.__getitem__, np.frombuffer(value.as_py() or b"", "<u4").tolist()))
                            for value in batch), pa.binary())

    return data(ids)
