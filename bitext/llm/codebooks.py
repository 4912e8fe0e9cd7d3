"""Compression of vectors to a few bytes: each part of a vector is named by the
nearest entry of a codebook for its position.

Codebooks are fitted by Lloyd's rounds over parts that live with their entry.
Members of an entry are spread over partitions by (position, entry, salt), so
a crowded entry has many owners. Owners judge and add up their own members;
only parts that go over to another entry are shuffled. Sums of members, one
row per entry, are all that leaves the tasks otherwise.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitext.llm.vectors import exact_type, longest, matrix, unpack

Key = tuple[int, int, int]
# Members that a task holds together before it passes them on.
MERGE_BYTES = 16 << 20


def _parts(x: np.ndarray, parts: int) -> np.ndarray:
    """Cut rows into equal consecutive parts, by position; zeros fill up the last."""
    width = -(-x.shape[1] // parts)
    filled = np.pad(x, ((0, 0), (0, parts * width - x.shape[1])))
    return filled.reshape(len(x), parts, width).swapaxes(0, 1)


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the nearest entry of each row, ties to the lower one, and
    its squared distance; exact for integers."""
    kind = exact_type((longest(x) + longest(entries)) ** 2)
    x, entries = x.astype(kind), entries.astype(kind)
    distances = (entries * entries).sum(1) - 2 * (x @ entries.T)
    found = distances.argmin(1)
    return found, (distances[np.arange(len(x)), found] + (x * x).sum(1)).astype(np.int64)


def _groups(members: np.ndarray, entry: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The members of each entry, packed."""
    order = np.argsort(entry, kind="stable")
    entries, starts = np.unique(entry[order], return_index=True)
    for e, rows in zip(entries, np.split(order, starts[1:])):
        yield int(e), members[rows].astype("<i8").tobytes()


def _merged(blocks: Iterator[tuple[Key, bytes]]) -> Iterator[tuple[Key, bytes]]:
    """Fewer, larger blocks of the same members."""
    held, size = defaultdict(list), 0
    for key, members in blocks:
        held[key].append(members)
        size += len(members)
        if size >= MERGE_BYTES:
            yield from ((k, b"".join(m)) for k, m in held.items())
            held, size = defaultdict(list), 0
    yield from ((k, b"".join(m)) for k, m in held.items())


def _key(position: int, entry: int, members: bytes, salts: int) -> Key:
    """Where members go. The salt comes from their content, so that a repeated
    task sends them to the same owner."""
    return position, entry, zlib.crc32(members) % salts


def _place(vectors: DataFrame, length: int, books: np.ndarray, salts: int) -> RDD:
    """All parts, as blocks of members by owner."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(p, e, m) for p, part in enumerate(_parts(matrix(batch["x"], length), len(books)))
                    for e, m in _groups(part, nearest(part, books[p])[0])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int32(), pa.int32(), pa.binary()))], ["position", "entry", "members"])

    blocks = vectors.select("x").mapInArrow(assign, "position int, entry int, members binary").rdd
    return blocks.map(lambda r: (_key(r.position, r.entry, bytes(r.members), salts), bytes(r.members)))


def _judge(members: RDD, books: np.ndarray, salts: int) -> RDD:
    """Members that stay, as (key, (None, members)), and those that go over to
    another entry, as (key, (new key, members)). None is moved yet."""
    def judge(blocks: Iterator[tuple[Key, bytes]]) -> Iterator[tuple[Key, tuple[Key | None, bytes]]]:
        for key, packed in _merged(blocks):
            position, entry, _ = key
            rows = unpack(packed, books.shape[2])
            for e, group in _groups(rows, nearest(rows, books[position])[0]):
                yield key, (None if e == entry else _key(position, e, group, salts), group)

    return members.mapPartitions(judge, preservesPartitioning=True)


def _sums(members: RDD, shape: tuple[int, int, int]) -> np.ndarray:
    """Per entry the sums of its members' components, then their number."""
    def add(blocks: Iterator[tuple[Key, bytes]]) -> Iterator[np.ndarray]:
        total = np.zeros((shape[0], shape[1], shape[2] + 1), np.int64)
        for (position, entry, _), packed in blocks:
            rows = unpack(packed, shape[2])
            total[position, entry, :-1] += rows.sum(0)
            total[position, entry, -1] += len(rows)
        yield total

    return members.mapPartitions(add).treeReduce(np.add)


def fit_codebooks(vectors: DataFrame, length: int, key: str = "vec_id", parts: int = 4, entries: int = 256,
                  rounds: int = 4) -> np.ndarray:
    """Codebooks by position, entry and component, for the integer vectors `x`.

    `vectors` and `length` are as `vectors.integer_vectors` returns them.
    Entries start as the parts of the rows with the smallest `key` (nulls
    last, ties by vector); a table of fewer rows has fewer entries. Each round
    moves entries to the mean of their members, rounded down; an entry without
    members stays. Repeated rows count each time. An empty table gives
    codebooks without entries.
    """
    first = vectors.select(key, "x").orderBy(F.col(key).asc_nulls_last(), "x").limit(entries).collect()
    books = _parts(np.array([r["x"] for r in first], np.int64).reshape(len(first), length), parts)
    if not first:
        return books
    owners = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = _place(vectors, length, books, owners).partitionBy(owners)
    judged = None
    for done in range(rounds):
        if done:
            before, judged = judged, _judge(members, books, owners).persist(StorageLevel.MEMORY_AND_DISK)
            stay = judged.filter(lambda m: m[1][0] is None).mapValues(lambda m: m[1])
            move = judged.filter(lambda m: m[1][0] is not None).map(lambda m: m[1])
            members = stay.union(move.partitionBy(owners))
        sums = _sums(members, books.shape)
        if done and before is not None:
            before.unpersist()
        used = sums[..., -1] > 0
        books = books.copy()
        books[used] = sums[used][:, :-1] // sums[used][:, -1:]
    if judged is not None:
        judged.unpersist()
    return books


def encode(x: Column, length: int, books: np.ndarray) -> Column:
    """A struct of `codes`, the nearest entry for each part of the vector `x`,
    and `error`, their squared distances added up."""
    @F.arrow_udf("codes array<int>, error bigint")
    def codes(x: pa.Array) -> pa.Array:
        found = [nearest(part, book) for part, book in zip(_parts(matrix(x, length), len(books)), books)]
        codes = np.stack([entry for entry, _ in found], 1).astype(np.int32)
        ends = pa.array(np.arange(0, codes.size + 1, len(books)), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(codes.ravel())),
                                           pa.array(sum(distance for _, distance in found))], ["codes", "error"])

    return codes(x)
