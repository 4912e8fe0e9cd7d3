"""Vectors as integers: which rows take part, packing into blocks, and exact
products of integer matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BLOCK_ROWS = 2048
BLOCK_BYTES = 4 << 20


def integer_vectors(df: DataFrame, scale: int, column: str = "embedding", out: str = "x") -> tuple[DataFrame, int]:
    """The rows of `df` whose vector can be used, with floor(scale * entry) of
    each entry as the array `out`, and the number of entries.

    Null vectors and vectors with a null, infinite or NaN entry are left out.
    So are vectors of another length than the most common one (the longest, if
    several are as common). An existing column `out` is replaced. A table
    without usable vectors gives no rows and length 0.
    """
    bad = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = df.where(F.col(column).isNotNull() & ~bad & (F.size(column) > 0))
    lengths = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).take(1)
    length = lengths[0]["length"] if lengths else 0
    scaled = F.transform(column, lambda c: F.floor(c.cast("double") * scale))
    return usable.where(F.size(column) == length).withColumn(out, scaled), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A list column of equally long vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def pack_blocks(rows: DataFrame, length: int, key: str | None = None) -> DataFrame:
    """Pack the vectors `x` of many rows into each row of (ids, x): x holds
    their entries as 64-bit integers, ids the column `key` in the same order.

    Blocks hold at most 2,048 vectors and 4 MB, so a task handles one with
    little memory and one matrix product.
    """
    most = max(1, min(MAX_BLOCK_ROWS, BLOCK_BYTES // (8 * max(length, 1))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            x = matrix(table["x"].combine_chunks(), length).astype("<i8")
            ids = pa.nulls(table.num_rows, pa.int64()) if key is None else table["key"]
            return pa.RecordBatch.from_pydict({"ids": pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                                               "x": pa.array([x.tobytes()], pa.binary())})

        for batch in batches:
            while batch.num_rows:
                room = most - sum(b.num_rows for b in waiting)
                waiting.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in waiting) == most:
                    yield block()
                    waiting.clear()
        if waiting:
            yield block()

    columns = ["x"] if key is None else [F.col(key).cast("long").alias("key"), "x"]
    return rows.select(*columns).mapInArrow(pack, "ids array<bigint>, x binary")


def unpack(block: bytes, length: int) -> np.ndarray:
    return np.frombuffer(block, "<i8").reshape(-1, length)


def longest(x: np.ndarray) -> float:
    """At least the length of the longest row."""
    return float(np.sqrt((x.astype(float) ** 2).sum(1).max(initial=0))) * (1 + 1e-6)


def exact_type(bound: float) -> type:
    """The fastest number type that holds all integers up to `bound` exactly."""
    for kind, bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
        if bound < 2 ** bits:
            return kind
    raise OverflowError("sums of products of these vectors exceed 64 bits")
