"""Exact nearest neighbours by inner product, in the three phases of a uniform
threshold.

The entries of a vector are cut into parts, and each part ranks the candidates
of a query by its own share of the score:

1. Every part lists its best candidates. The k-th best whole score among the
   listed ones is a safe cutoff: the k-th best of all candidates reaches it.
2. A score that reaches the cutoff has at least one part that reaches an equal
   share of it. So each part collects the candidates that do.
3. The whole scores of the collected candidates settle the result.

Queries and candidates meet in blocks. Each pair of blocks yields at most k
rows a query, so ties and repeated vectors don't add up.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bitext.llm.vectors import MAX_BLOCK_ROWS, exact_type, longest, pack_blocks, unpack
from bitext.operators.common import materialize

_FOUND = pa.struct([("at", pa.int32()), ("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


class _Pair:
    """A block of queries and a block of candidates, with each part's share of
    their scores. A query's own id is no candidate."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, parts: int):
        kind = exact_type(parts * longest(queries) * longest(candidates))
        self.query_ids, self.ids = query_ids, ids
        self.queries, self.candidates = queries.astype(kind), candidates.astype(kind)
        self.low = np.iinfo(kind).min if kind is np.int64 else -np.inf
        cuts = np.array_split(np.arange(queries.shape[1]), parts)
        self.shares = [self.queries[:, c] @ self.candidates[:, c].T for c in cuts if len(c)]
        self.own = query_ids[:, None] == ids[None, :]

    def listed(self, k: int) -> tuple[np.ndarray, ...]:
        """The k best whole scores among each part's k best candidates."""
        k = min(k, len(self.ids))
        at = []
        for share in self.shares:
            share = np.where(self.own, self.low, share)
            at.append(np.argpartition(share, len(self.ids) - k, axis=1)[:, -k:])
        best = np.sort(np.concatenate(at, axis=1), axis=1)
        scores = np.einsum("qcd,qd->qc", self.candidates[best], self.queries)
        again = np.zeros(best.shape, bool)
        again[:, 1:] = best[:, 1:] == best[:, :-1]
        scores[again | np.take_along_axis(self.own, best, axis=1)] = self.low
        query, at = np.nonzero(scores > self.low)
        return self._first(query, best[query, at], scores[query, at], k)

    def collected(self, k: int, cutoffs: np.ndarray) -> tuple[np.ndarray, ...]:
        """The k best candidates of each query among those with a part that
        reaches its share of the cutoff."""
        shares = -(-cutoffs // len(self.shares))
        reached = np.zeros(self.own.shape, bool)
        for share in self.shares:
            reached |= share >= shares[:, None]
        query, at = np.nonzero(reached & ~self.own)
        scores = sum(share[query, at] for share in self.shares)
        good = scores >= cutoffs[query]
        return self._first(query[good], at[good], scores[good], k)

    def _first(self, query: np.ndarray, at: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Each query's first k by falling score, ties by id."""
        order = np.lexsort((self.ids[at], -scores, query))
        query, at, scores = query[order], at[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return tuple(x[place < k] for x in (query, self.query_ids[query], self.ids[at], scores))


def _each_pair(search: Callable[..., tuple[np.ndarray, ...]], length: int, parts: int) -> Callable:
    """A function of Spark columns that applies `search` to every pair of blocks."""
    @F.arrow_udf("array<struct<at int, query_id bigint, id bigint, score bigint>>")
    def found(query_ids: pa.Array, queries: pa.Array, ids: pa.Array, candidates: pa.Array, cutoffs: pa.Array) -> pa.Array:
        results, ends = [], [0]
        for q_ids, q, c_ids, c, cut in zip(query_ids, queries, ids, candidates, cutoffs):
            pair = _Pair(q_ids.values.to_numpy(), unpack(q.as_buffer(), length), c_ids.values.to_numpy(),
                         unpack(c.as_buffer(), length), parts)
            got = search(pair, cut.values.to_numpy())
            results.append(pa.StructArray.from_arrays([pa.array(x.astype(np.int64)).cast(f.type) for x, f in zip(got, _FOUND)],
                                                      fields=list(_FOUND)))
            ends.append(ends[-1] + len(got[0]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(results) if results else pa.array([], _FOUND))

    return found


def exact_top_k(vectors: DataFrame, length: int, is_query: Column, k: int = 5, key: str = "vec_id",
                parts: int = 2) -> DataFrame:
    """(query_id, rank, `key`, score): for each row that `is_query` names, the k
    rows with the highest inner products of the integer vectors `x`, ties by
    smaller `key`; fewer if there are no more.

    `vectors` and `length` are as `vectors.integer_vectors` returns them. Rows
    with a null `key` take no part. Rows that share the query's key are no
    candidates, and a repeated query gets its own rows for each copy. An empty
    table gives no rows.
    """
    named = vectors.where(F.col(key).isNotNull())
    asked = named.where(is_query)
    candidates = materialize(pack_blocks(named, length, key)).select("ids", "x")
    packed = pack_blocks(asked.repartition(asked.count() // MAX_BLOCK_ROWS + 1), length, key)
    queries = materialize(packed.select(F.monotonically_increasing_id().alias("block"), F.col("ids").alias("query_ids"),
                                        F.col("x").alias("queries")))

    def search(queries: DataFrame, method: Callable[..., tuple[np.ndarray, ...]]) -> DataFrame:
        # The queries are a stated part of the table: blocks of them pass over blocks of all rows.
        pairs = queries.crossJoin(candidates)
        found = _each_pair(method, length, parts)("query_ids", "queries", "ids", "x", "cutoffs")
        rows = pairs.select("block", F.inline(found))
        order = Window.partitionBy("block", "at").orderBy(F.desc("score"), "id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    listed = search(queries.withColumn("cutoffs", F.array().cast("array<bigint>")), lambda pair, _: pair.listed(k))
    # Without k candidates there is no cutoff, and all of them are collected.
    lowest = -2 ** 53
    cutoff = F.max(F.when(F.col("rank") == k, F.col("score")))
    by_query = listed.groupBy("block", "at").agg(F.coalesce(cutoff, F.lit(lowest)).alias("cutoff"))
    by_block = by_query.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "cutoff"))).alias("known"))
    known = F.map_from_entries("known")
    cutoffs = F.transform(F.sequence(F.lit(0), F.size("query_ids") - 1),
                          lambda at: F.coalesce(F.element_at(known, at), F.lit(lowest)))
    informed = queries.join(materialize(by_block), "block", "left").withColumn("cutoffs", cutoffs).drop("known")
    found = search(materialize(informed), lambda pair, cutoffs: pair.collected(k, cutoffs))
    return found.select("query_id", "rank", F.col("id").alias(key), "score")
