"""Byte-pair encoding and decoding of whole documents with a given vocabulary.

The vocabulary file is the JSON format of the `tokenizers` library, for models
that lower-case, drop white space and mark word ends. Its merges are applied
here in rounds over many words at once: the symbols of all new words of a
batch lie in one flat array, each round looks up every adjacent pair by binary
search over the sorted pair keys, and each word joins its pairs of lowest rank.

The ids are those of the library for every character up to Unicode 15; letters
that Unicode has added since can be split in other places.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: Latin-1's visible
    characters for themselves, the rest from U+0100 on, in order."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class Codec:
    """Encodes and decodes texts with one vocabulary; `vocabulary` is the file's content."""

    def __init__(self, vocabulary: bytes | str, max_cached_words: int = 200_000):
        file = json.loads(vocabulary)
        ids: dict[str, int] = file["model"]["vocab"]
        end = file["model"]["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.byte_ids = np.array([ids[x] for x in letters], np.int64)
        self.last_byte_ids = np.array([ids[x + end] for x in letters], np.int64)
        left, right = (np.array([ids[pair[i]] for pair in file["model"]["merges"]], np.int64) for i in (0, 1))
        made = np.array([ids[a + b] for a, b in file["model"]["merges"]], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made[order]
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(
            self.special, key=len, reverse=True))) + ")") if self.special else None
        self.tokens = {i: x for x, i in [*ids.items(), *self.special.items()]}
        self.words: dict[str, bytes] = {}
        self.max_cached_words = max_cached_words

    def _merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        raw = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols, owner = self.byte_ids[data], np.repeat(np.arange(len(raw)), sizes)
        last = np.cumsum(sizes) - 1
        symbols[last] = self.last_byte_ids[data[last]]
        done_ids, done_owner = [], []
        while len(symbols):
            pairs = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            known = (self.keys[at] == pairs) & (owner[:-1] == owner[1:])
            rank = np.where(known, self.ranks[at], NO_RANK)
            best = np.full(len(raw), NO_RANK)
            np.minimum.at(best, owner[:-1], rank)
            open_word = best < NO_RANK
            join = known & (rank == best[owner[:-1]])
            # Of overlapping equal pairs (a a a), every second one from the left joins.
            starts = np.flatnonzero(join)
            if len(starts):
                run = np.r_[True, np.diff(starts) != 1]
                place = np.arange(len(starts)) - np.maximum.accumulate(np.where(run, np.arange(len(starts)), 0))
                starts = starts[place % 2 == 0]
            symbols[starts] = self.made[at[starts]]
            keep = np.ones(len(symbols), bool)
            keep[starts + 1] = False
            finished = ~open_word[owner]
            done_ids.append(symbols[finished])
            done_owner.append(owner[finished])
            keep &= ~finished
            symbols, owner = symbols[keep], owner[keep]
        ids, owner = np.concatenate(done_ids or [symbols]), np.concatenate(done_owner or [owner])
        order = np.argsort(owner, kind="stable")
        ends = 4 * np.cumsum(np.bincount(owner, minlength=len(raw)))
        data = ids[order].astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _learn(self, chunks: set[str]) -> None:
        """Encode the chunks of text that have not been seen yet."""
        new = chunks.difference(self.words)
        if len(self.words) + len(new) > self.max_cached_words:
            self.words = {}
            new = chunks
        parts = {chunk: self._parts(chunk) for chunk in new}
        words = list({word for found in parts.values() for word in found})
        ids = {}
        for start in range(0, len(words), 50_000):
            ids.update(zip(words[start:start + 50_000], self._merge(words[start:start + 50_000])))
        self.words.update((chunk, b"".join([ids[word] for word in found])) for chunk, found in parts.items())

    def _parts(self, text: str) -> list[str]:
        # Lower-casing each character by itself leaves no final sigma.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return WORD_PARTS.findall(text)

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        # White space ends a word and is dropped, so what stands between blanks is encoded by itself.
        chunks = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(set().union(*chunks))
        return [b"".join(map(self.words.__getitem__, found)) for found in chunks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        # Every second piece is a special token.
        pieces = [self.split_special.split(text) if self.split_special else [text] for text in texts]
        plain = iter(self._encode_plain([piece for found in pieces for piece in found[::2]]))
        return [b"".join([self.special[piece].to_bytes(4, "little") if i % 2 else next(plain)
                          for i, piece in enumerate(found)]) for found in pieces]

    def decode(self, ids: bytes) -> str:
        """The tokens' texts, separated by spaces, as a vocabulary without a decoder of its own gives them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> Codec:
    """The codec of this Python worker, built once for each vocabulary."""
    return Codec(vocabulary)


def _portions(batches: Iterator[pd.Series], max_chars: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in lists that end once they hold `max_chars`, so that few long texts are worked on at a time."""
    for batch in batches:
        waiting, size = [], 0
        for text in batch:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size >= max_chars:
                yield waiting
                waiting, size = [], 0
        if waiting:
            yield waiting


def encode_documents(docs: DataFrame, vocabulary: bytes, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """`docs` with the token ids of each text as one binary value of
    little-endian unsigned 32-bit integers.

    Special tokens that stand in a text become their ids; none are added. Null
    and empty texts have no tokens. Every row and column stays; a column named
    `out_col` is replaced.
    """
    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for portion in _portions(texts):
            yield pd.Series(codec(vocabulary).encode(portion), dtype=object)

    return docs.withColumn(out_col, encode(F.col(text_col).cast("string")))


def decode_documents(encoded: DataFrame, vocabulary: bytes, ids_col: str = "token_ids",
                     out_col: str = "decoded") -> DataFrame:
    """`encoded` with the text that each row's token ids stand for; null ids give ''."""
    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in ids:
            yield pd.Series([codec(vocabulary).decode(x or b"") for x in batch], dtype=object)

    return encoded.withColumn(out_col, decode(ids_col))


def round_trip_documents(docs: DataFrame, vocabulary: bytes, text_col: str = "text") -> DataFrame:
    """`docs` with the columns token_ids and decoded, as encode_documents and
    then decode_documents give them, in one pass: half as many Python workers
    hold the vocabulary and the texts."""
    @F.pandas_udf("token_ids binary, decoded string")
    def recode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for portion in _portions(texts):
            ids = codec(vocabulary).encode(portion)
            yield pd.DataFrame({"token_ids": ids, "decoded": list(map(codec(vocabulary).decode, ids))}, dtype=object)

    both = recode(F.col(text_col).cast("string"))
    kept = [c for c in docs.columns if c.lower() not in ("token_ids", "decoded")]
    coded = docs.select(*[docs[c] for c in kept], both.alias("_coded"))
    return coded.select(*[coded[c] for c in kept], "_coded.token_ids", "_coded.decoded")
