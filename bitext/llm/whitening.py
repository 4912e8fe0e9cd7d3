"""Whitening of embeddings: principal components by Golub-Kahan-Lanczos
bidiagonalisation.

The centred rows form a tall matrix A. Starting from one direction v, the
method alternates u = Av and v = A'u, keeps both sets of directions orthogonal,
and so turns A into a small bidiagonal matrix whose singular values and
vectors give those of A.

A left direction u is as long as the table, but always a combination A w of
its columns. So only w is kept, and tasks compute u again from their own
rows: nothing of the table's size is stored or moved between steps, and a
lost executor costs only its tasks. One pass over the rows does both products
of a step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitext.llm.vectors import BLOCK_BYTES, matrix, pack_blocks, unpack
from bitext.operators.common import materialize

# Directions whose deviation is this small beside the largest have no variance.
RANK_TOLERANCE = 1e-10
CHECK_EVERY = 8
# What one task reads in a pass.
TASK_BYTES = 64 << 20


@dataclass
class Whitening:
    """Principal components of `n` distinct vectors with entry sums `sums`.
    `components` has one unit vector per column, by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _centre(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x minus the mean, rounded once: the numerators are exact integers."""
    whole, rest = np.divmod(sums, n)
    return ((x - whole) * n - rest) / n


def _sum_blocks(blocks: RDD, length: int, f: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of the arrays f(block) over all blocks, None without blocks.
    Each task adds up its own blocks first, so the driver gets one short array
    a task, without a shuffle."""
    def add(own: Iterator[bytes]) -> Iterator[np.ndarray]:
        parts = (f(unpack(block, length)) for block in own)
        total = next(parts, None)
        if total is not None:
            yield sum(parts, total)

    # An empty table has partitions without a sum.
    parts = blocks.mapPartitions(add).collect()
    return sum(parts[1:], parts[0]) if parts else None


def _merged(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Small blocks of one task put together."""
    waiting: list[bytes] = []
    for block in blocks:
        if waiting and sum(map(len, waiting)) + len(block) > BLOCK_BYTES:
            yield b"".join(waiting)
            waiting = []
        waiting.append(block)
    if waiting:
        yield b"".join(waiting)


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """`v` without its share in the orthonormal columns of `basis`; done twice,
    as one subtraction leaves rounding errors."""
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def _bidiagonalise(blocks: RDD, length: int, n: int, sums: np.ndarray, wanted: int):
    """Right directions V and the bidiagonal B with A V = U B, and the sum of
    squares of A. Runs until the `wanted` largest singular values are settled
    and no direction left can exceed them, or V is complete."""
    rng = np.random.default_rng(0)
    V, W, Q = (np.zeros((length, 0)) for _ in range(3))
    B = np.zeros((length, length + 1))
    v, w, beta, total = rng.normal(size=length), np.zeros(length), 0.0, None
    v /= np.linalg.norm(v)
    for j in range(length):
        r, left = v - beta * w, W

        def products(x: np.ndarray) -> np.ndarray:
            a = _centre(x, n, sums)
            u = a @ r
            return np.concatenate([[u @ u, (a * a).sum()], a.T @ u, (a @ left).T @ u])

        got = _sum_blocks(blocks, length, products)
        total = got[1] if total is None else total
        if not total:
            return np.zeros((length, 0)), np.zeros((0, 0)), 0.0
        tiny = RANK_TOLERANCE * np.sqrt(total)
        image, overlap = got[2:2 + length], got[2 + length:]
        alpha = np.sqrt(max(0.0, got[0] - overlap @ overlap))
        if alpha > tiny:
            w, q = (r - W @ overlap) / alpha, (image - Q @ overlap) / alpha
        else:
            alpha, w, q = 0.0, np.zeros(length), np.zeros(length)
        V, W, Q = np.column_stack([V, v]), np.column_stack([W, w]), np.column_stack([Q, q])
        B[j, j] = alpha
        if j + 1 == length:
            break
        v = _orthogonal(q, V)
        beta = float(np.linalg.norm(v))
        if beta <= tiny:  # all of these directions is explored: go on with a new one
            v, beta = _orthogonal(rng.normal(size=length), V), 0.0
        v /= np.linalg.norm(v)
        B[j, j + 1] = beta
        if j + 1 >= wanted and (j + 1) % CHECK_EVERY == 0:
            left_vectors, sizes, _ = np.linalg.svd(B[:j + 1, :j + 1])
            open_ends = beta * np.abs(left_vectors[-1, :wanted])
            if open_ends.max() <= 1e-14 * sizes[0] and total - (sizes ** 2).sum() < sizes[wanted - 1] ** 2:
                break
    size = V.shape[1]
    return V, B[:size, :size], total


def fit_whitening(vectors: DataFrame, length: int, components: int = 16) -> Whitening:
    """The largest principal components of the distinct vectors `x`.

    `vectors` and `length` are as `vectors.integer_vectors` returns them.
    Repeated vectors count once. Directions without variance are no
    components, so there may be fewer than asked for: none for an empty table
    or a single vector.
    """
    packed = materialize(pack_blocks(vectors.select("x").distinct(), length))
    blocks = packed.select("x").rdd.map(lambda r: bytes(r.x))
    counted = _sum_blocks(blocks, length, lambda x: np.append(x.sum(0), len(x)))
    if counted is None:
        return Whitening(0, np.zeros(0, int), np.zeros((length, 0)), np.zeros(0), np.zeros(0), 0.0)
    n, sums = int(counted[-1]), counted[:-1]
    # Many passes follow: a task should have more than a few rows, and read them from memory.
    blocks = blocks.coalesce(max(blocks.ctx.defaultParallelism, n * length * 8 // TASK_BYTES)).mapPartitions(_merged).persist(
        StorageLevel.MEMORY_AND_DISK)
    wanted = min(components, length)
    V, B, total = _bidiagonalise(blocks, length, n, sums, wanted)
    _, sizes, right = np.linalg.svd(B) if total else (None, np.zeros(0), np.zeros((0, 0)))
    kept = sizes[:wanted] > RANK_TOLERANCE * np.sqrt(total)
    vectors_, sizes = (V @ right.T)[:, :wanted][:, kept], sizes[:wanted][kept]
    variances = sizes ** 2 / n
    scaled, error = vectors_ / np.sqrt(variances), 0.0
    if len(sizes):
        def spread(x: np.ndarray) -> np.ndarray:
            y = _centre(x, n, sums) @ scaled
            return y.T @ y

        covariance = _sum_blocks(blocks, length, spread) / n
        error = float(np.abs(covariance - np.eye(len(sizes))).max())
    blocks.unpersist()
    return Whitening(n, sums, vectors_, variances, sizes ** 2 / total if total else sizes, error)


def whitened(x: Column, model: Whitening) -> Column:
    """The vector `x` along each component, in standard deviations."""
    n, sums = model.n, model.sums
    scaled = model.components / np.sqrt(model.variances)
    length = len(scaled)

    @F.arrow_udf("array<double>")
    def project(x: pa.Array) -> pa.Array:
        y = _centre(matrix(x, length), n, sums) @ scaled
        ends = np.arange(0, y.size + 1, max(y.shape[1], 1)) if y.shape[1] else np.zeros(len(y) + 1)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(y.ravel()))

    return project(x)
