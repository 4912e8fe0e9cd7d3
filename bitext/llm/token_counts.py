"""Exact token counts of every prefix of a text.

A byte-pair encoding of a prefix ends in one token, and what stands before it
is the encoding of a shorter prefix. Walking through a word from left to
right, the last token of each prefix is the longest vocabulary entry that ends
there and that the encoder would leave standing beside the token before it.
One pass so gives the count of every prefix, and questions about truncation
and budgets need no further encoding.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitext.llm.bpe import byte_letters

WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Endings that are split off whole; cut short, their letter stands alone.
LONG_ENDINGS = {"'re", "'ve", "'ll"}
LONG_SPACE = regex.compile(r"(\s{2,})")
# Words of up to this many bytes are counted together.
SHORT_WORD = 40
# Places for remembered answers, and what spreads keys over them.
PLACES, SPREAD = 1 << 21, np.int64(0x1E3779B97F4A7C15)


def _words(chunk: str) -> list[str]:
    """The words of a chunk; the first test finds most of those that are one word."""
    if (chunk[1:] if chunk[0] == " " else chunk).isalpha() and max(chunk) < "\u0250":
        return [chunk]
    return WORD_PARTS.findall(chunk)


def _slices(counts: np.ndarray, sizes: Iterable[int]) -> list[bytes]:
    """32-bit counts cut into pieces of the given sizes."""
    packed = counts.tobytes()
    ends = [0, *accumulate(4 * int(n) for n in sizes)]
    return [packed[a:b] for a, b in zip(ends, ends[1:])]


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The counts of adjacent parts as those of one text, and the total after each part."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    counts = np.frombuffer(b"".join(parts), np.int32).copy()
    totals = np.cumsum(counts[np.cumsum(sizes) - 1], dtype=np.int32)
    counts[sizes[0]:] += np.repeat(totals[:-1], sizes[1:])
    return counts, totals


class PrefixCounter:
    """Counts tokens with one byte-level vocabulary; `vocabulary` is the content of its JSON file."""

    def __init__(self, vocabulary: bytes | str, max_cached_words: int = 600_000):
        file = json.loads(vocabulary)
        value = {letter: i for i, letter in enumerate(byte_letters())}

        def raw(token: str) -> bytes:
            return bytes(value[c] for c in token)

        special = {x["content"] for x in file["added_tokens"]}
        self.tokens = {raw(t): i for t, i in file["model"]["vocab"].items() if t not in special}
        # A tree of the tokens read backwards: (node, byte) leads to a node, which may end a token.
        self.behind: dict[int, int] = {}
        self.ends: dict[int, int] = {}
        for token, i in self.tokens.items():
            node = 0
            for byte in reversed(token):
                node = self.behind.setdefault(node << 8 | byte, len(self.behind) + 1)
            self.ends[node] = i
        steps = np.array(sorted(self.behind.items()), np.int64)
        self.steps, self.step_to = steps[:, 0].copy(), steps[:, 1].copy()
        self.ends_at = np.full(len(self.behind) + 1, -1)
        self.ends_at[list(self.ends)] = list(self.ends.values())
        merges = [(self.tokens[raw(a)], self.tokens[raw(b)], self.tokens[raw(a) + raw(b)])
                  for a, b in file["model"]["merges"]]
        self.ranks = {a << 32 | b: rank for rank, (a, b, _) in enumerate(merges)}
        self.made_of = {made: (a, b, rank) for rank, (a, b, made) in reversed(list(enumerate(merges)))}
        self.edges: tuple[dict[int, list], dict[int, list]] = ({}, {})
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) \
            if special else None
        self.beside: dict[int, bool] = {}
        self.asked, self.answers = np.full(PLACES, -1), np.zeros(PLACES, bool)
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.max_cached_words = max_cached_words

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that stand at the left (0) or right (1) edge of a token
        while it is put together, each with the rank of the merge that ends it."""
        if (known := self.edges[side].get(token)) is None:
            known = [(token, len(self.ranks))]
            while (parts := self.made_of.get(known[-1][0])) is not None:
                known.append((parts[side], parts[2]))
            self.edges[side][token] = known = known[::-1]
        return known

    def _stands(self, left: int, right: int) -> bool:
        """Whether the encoder leaves two adjacent tokens apart: at no time does
        a merge across their border come before those within them."""
        if (known := self.beside.get(left << 32 | right)) is not None:
            return known
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        never = len(self.ranks)
        apart = True
        while apart and (i < len(a) and j < len(b)):
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.ranks.get(x << 32 | y, never)
            # Of equal merges the leftmost comes first.
            apart = across == never or across >= x_ends or across > y_ends
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1
        self.beside[left << 32 | right] = apart
        return apart

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """_stands() for many pairs of tokens."""
        pairs = left << 32 | right
        place = pairs * SPREAD >> 20 & PLACES - 1
        apart, unknown = self.answers[place], self.asked[place] != pairs
        if unknown.any():
            new, at = np.unique(pairs[unknown], return_inverse=True)
            answers = np.fromiter((self._stands(pair >> 32, pair & 0xFFFFFFFF) for pair in new.tolist()), bool, len(new))
            apart[unknown] = answers[at]
            place = place[unknown]
            self.asked[place] = pairs[unknown]
            # Of pairs with the same place the one that was stored there keeps it.
            stored = self.asked[place] == pairs[unknown]
            self.answers[place[stored]] = answers[at[stored]]
        return apart

    def _count_short(self, words: list[bytes]) -> np.ndarray:
        """The tokens of each word's first 1, 2, ... characters, word after word.

        All words
        advance by one byte at a time; the longest come first, so those that
        still go on are the first ones."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        width = int(sizes.max(initial=0))
        text = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in order), np.uint8).reshape(len(words), width)
        text = text.T.astype(np.int64)
        last, count = np.full((width + 1, len(words)), -1), np.zeros((width + 1, len(words)), np.int64)
        for end in range(1, width + 1):
            at = np.arange(np.searchsorted(-sizes[order], -end, "right"))
            left_open, node, fits = np.ones(len(at), bool), np.zeros(len(at), np.int64), []
            for start in range(end - 1, -1, -1):
                step = node << 8 | text[start, at]
                place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                known = self.steps[place] == step
                at, node = at[known], self.step_to[place[known]]
                if not len(at):
                    break
                token = self.ends_at[node]
                fits.append((start, at[token >= 0], token[token >= 0]))
            for start, at, token in reversed(fits):
                chosen = left_open[at]
                if start:
                    chosen[chosen] = self._apart(last[start, at[chosen]], token[chosen])
                at = at[chosen]
                last[end, at], count[end, at], left_open[at] = token[chosen], count[start, at] + 1, False
        # A character ends where no continuation byte follows.
        follows = np.vstack([text[1:], np.zeros((1, len(words)), np.int64)])
        ends = (np.arange(width)[:, None] < sizes[order]) & (follows & 0xC0 != 0x80)
        back = np.argsort(order)
        return count[1:].T[back][ends.T[back]].astype(np.int32)

    def _count_long(self, word: bytes) -> np.ndarray:
        """As _count_short(), for one word."""
        behind, ends = self.behind.get, self.ends.get
        last, count = [-1], [0]
        for end in range(1, len(word) + 1):
            node, start, fits = 0, end, []
            while start and (node := behind(node << 8 | word[start - 1])):
                start -= 1
                if (token := ends(node)) is not None:
                    fits.append((start, token))
            start, token = next((start, token) for start, token in reversed(fits)
                                if not start or self._stands(last[start], token))
            last.append(token)
            count.append(count[start] + 1)
        return np.array([n for n, byte in zip(count[1:], word[1:] + b" ") if byte & 0xC0 != 0x80], np.int32)

    def _learn_words(self, words: list[str]) -> dict[str, bytes]:
        """For each word, the tokens of its first 1, 2, ... characters, as 32-bit integers."""
        coded = [word.encode("utf-8", "replace") for word in words]
        long = {word: self._count_long(data).tobytes() for word, data in zip(words, coded) if len(data) > SHORT_WORD}
        short = [word for word in words if word not in long] if long else words
        counts = self._count_short([data for data in coded if len(data) <= SHORT_WORD])
        found = dict(zip(short, _slices(counts, map(len, short)))) | long
        for word in found.keys() & LONG_ENDINGS:
            changed = np.frombuffer(found[word], np.int32).copy()
            changed[1] = 2
            found[word] = changed.tobytes()
        return found

    def _learn(self, chunks: set[str]) -> None:
        new = chunks.difference(self.chunks)
        if len(self.chunks) + len(new) > self.max_cached_words // 2:
            # Words that are still in use come back from the older half; the rest goes with it next time.
            self.older, self.chunks, self.beside = self.chunks, {}, {}
            new = chunks
        again = new & self.older.keys()
        self.chunks.update((chunk, self.older[chunk]) for chunk in again)
        new = list(new - again)
        parts = list(map(_words, new))
        every = list(chain.from_iterable(parts))
        if not every:
            return
        words = self._learn_words(list(set(every)))
        counts, totals = _joined([words[word] for word in every])
        # Totals run on over all chunks; each starts again from 0.
        before = np.r_[0, totals][np.cumsum([0, *map(len, parts)])[:-1]]
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        self.chunks.update(zip(new, _slices(counts - np.repeat(before, sizes).astype(np.int32), sizes)))

    def _cut(self, text: str) -> tuple[list[str], list[tuple[int, str]]]:
        """Chunks of a text that are encoded apart from each other, and its
        longer runs of white space with the places where they start.

        A single blank belongs to the word after it, so the text can be cut
        before each. Where white space is longer, all but its last character is
        one piece; at the end of a text, all of it is.
        """
        chunks, runs, size = [], [], 0
        for i, piece in enumerate(LONG_SPACE.split(text)):
            if i % 2:
                runs.append((size, piece))
                chunks.append(piece[:-1] if size + len(piece) < len(text) else piece)
            elif piece:
                cut = [f" {x}" for x in piece.split(" ")]
                cut[0] = cut[0][1:]
                if runs:
                    cut[0] = runs[-1][1][-1] + cut[0]
                chunks += cut if cut[0] else cut[1:]
            size += len(piece)
        return chunks, runs

    def _plain_prefixes(self, texts: list[str]) -> list[np.ndarray]:
        """As prefixes(), for texts without special tokens."""
        cuts = [self._cut(text) for text in texts]
        self._learn(set().union(*[chunks for chunks, _ in cuts], [run for _, runs in cuts for _, run in runs]))
        found = []
        for chunks, runs in cuts:
            parts = list(map(self.chunks.__getitem__, chunks))
            if not parts:
                found.append(np.zeros(0, np.int32))
                continue
            counts, _ = _joined(parts)
            for start, run in runs:
                whole = np.frombuffer(self.chunks[run], np.int32)[-1]
                counts[start + len(run) - 1] = (counts[start - 1] if start else 0) + whole
            found.append(counts)
        return found

    def prefixes(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """For each text, the tokens of its first 1, 2, ... characters."""
        plain: list[str] = []
        specials = []
        for text in texts:
            text = text or ""
            start, own = 0, []
            for match in self.special.finditer(text) if self.special else ():
                # Until its last character is there, a special token is ordinary text.
                plain.append(text[start:match.end() - 1])
                own.append(match.start() - start)
                start = match.end()
            plain.append(text[start:])
            specials.append(own)
        counted = iter(self._plain_prefixes(plain))
        found = []
        for own in specials:
            parts, base = [], 0
            for whole in own:
                parts.append(next(counted) + base)
                base = (int(parts[-1][whole - 1]) if whole else base) + 1
                parts.append(np.array([base], np.int32))
            parts.append(next(counted) + base)
            found.append(np.concatenate(parts) if own else parts[0])
        return found


@lru_cache(maxsize=2)
def counter(vocabulary: bytes) -> PrefixCounter:
    """The counter of this Python worker, built once for each vocabulary."""
    return PrefixCounter(vocabulary)


def prefix_token_counts(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text",
                        max_bytes: int = 4_000_000) -> DataFrame:
    """Columns doc_id, n_bytes and prefix_counts of every row: element i of the
    array is the number of tokens of the first i characters.

    Null and empty texts have an empty array and 0 bytes. Repeated rows stay;
    an empty table gives no rows. Other columns are ignored. A task counts texts of `max_bytes` bytes together at a time;
    a longer text is counted alone.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       F.octet_length(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).cast("long").alias("n_bytes"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column("n_bytes").to_numpy())
            start = 0
            while start < batch.num_rows:
                done = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, done + max_bytes, "right")))
                part = batch.slice(start, end - start)
                held = counter(vocabulary).prefixes(part.column("text").to_pylist())
                offsets = np.r_[0, np.cumsum([len(x) for x in held])].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("n_bytes"),
                     pa.ListArray.from_arrays(offsets, np.concatenate(held))], ["doc_id", "n_bytes", "prefix_counts"])
                start = end

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, prefix_counts array<int>")


def chars_within(prefix_counts: Column, max_tokens: int) -> Column:
    """The length of the longest prefix with at most `max_tokens` tokens."""
    fits = F.array_position(F.reverse(F.transform(prefix_counts, lambda n: n <= max_tokens)), True)
    return F.when(fits == 0, 0).otherwise(F.size(prefix_counts) + 1 - fits)
