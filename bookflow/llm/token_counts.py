"""Token counts of documents of any length with a byte-level BPE tokenizer file."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from bookflow.llm.byte_bpe import WHITE_SPACE
from bookflow.llm.workers import per_worker

# Longer texts are encoded in overlapping chunks of this many characters.
CHUNK_CHARS = 1 << 16
# First overlap of two chunks; doubled until they agree.
OVERLAP_CHARS = 256
# Word counts that a worker remembers.
REMEMBERED = 300_000

# Places where pre-splitting cuts whatever stands further left or right: after a run of
# letters or digits, and before white space that follows another character.
_STABLE = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=\S)(?=\s)")


def stable_boundaries(text: str, first: int, last: int, specials: list[str]) -> set[int]:
    """Stable cut positions of ``text`` from ``first`` to ``last``, none inside a special token."""
    found = {m.start() for m in _STABLE.finditer(text, first, last)} - {first, last}
    for special in specials:
        at = text.find(special, max(0, first - len(special)))
        while 0 <= at < last:
            found.difference_update(range(at + 1, at + len(special)))
            at = text.find(special, at + 1)
    return found


def count_in_chunks(text: str, starts_of, specials: list[str], chunk: int = CHUNK_CHARS,
                    overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text`` from encodings of overlapping chunks.

    ``starts_of`` gives the start offsets of a string's tokens. Two neighbouring chunks are
    spliced at a stable boundary where a token starts in both. Where their overlap has
    none, it is doubled; a stretch without any boundary is encoded as one chunk.
    """
    total, spliced, base, end = 0, 0, 0, min(len(text), chunk)
    starts = starts_of(text[:end])
    while end < len(text):
        width = overlap
        while True:
            again = max(spliced, end - width)
            new_end = min(len(text), end + chunk)
            following = starts_of(text[again:new_end])
            common = ({base + s for s in starts} & {again + s for s in following}
                      & stable_boundaries(text, again, end, specials))
            if common or again == spliced:
                break
            width *= 2
        if common:
            cut = max(common)
            total += sum(spliced <= base + s < cut for s in starts)
            spliced = cut
        base, end, starts = again, new_end, following
    return total + sum(base + s >= spliced for s in starts)


def token_count(text: Column, tokenizer_path: str | None = None) -> Column:
    """Number of tokens of a string column, as the tokenizer library counts a whole text.

    The file must hold a byte-level BPE tokenizer without a normaliser. No begin, end or
    padding tokens are added; special-token strings inside a text are one token each. Null
    and empty texts have none. Ordinary texts are cut before white space, which never
    changes the tokens, and a worker encodes a word again only after forgetting it.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    name = f"tokenizer_{hashlib.sha256(definition.encode()).hexdigest()}"

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import re

        import tokenizers

        tokenizer = per_worker(name, lambda: tokenizers.Tokenizer.from_str(definition))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        words = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
        known: dict[str, int] = per_worker(f"{name}_words", dict)

        def starts_of(part: str) -> list[int]:
            return [start for start, _ in tokenizer.encode(part, add_special_tokens=False).offsets]

        def learn(texts: list[str]) -> None:
            new = list({word for text in texts for word in words.findall(text) if word not in known})
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list({word for text in texts for word in words.findall(text)})
            known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))

        for batch in batches:
            counts = []
            for at in range(0, len(batch), 200):
                texts = [t or "" for t in batch.slice(at, 200).to_pylist()]
                learn([t for t in texts if len(t) <= CHUNK_CHARS])
                counts += [sum(map(known.__getitem__, words.findall(t))) if len(t) <= CHUNK_CHARS
                           else count_in_chunks(t, starts_of, specials) for t in texts]
            yield pa.array(counts, pa.int64())

    return count(text)
