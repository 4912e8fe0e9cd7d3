"""Embedding operators against plain numpy, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bitext.llm import codebooks, topk, whitening
from bitext.llm.vectors import exact_type, integer_vectors, pack_blocks, unpack

SCHEMA = "vec_id long, embedding array<float>, x string, label int"


def made_up(spark, n, length=6, seed=1):
    """Rows with repeated vectors, ties, and vectors that take no part."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, length)) * np.arange(1, length + 1)
    vectors[n // 2:n // 2 + n // 4] = vectors[0]
    rows = [(i, [float(v) for v in vector], "clash", i % 3 or None) for i, vector in enumerate(vectors)]
    nan = float("nan")
    odd = [(n, None, None, 1), (n + 1, [None] + [1.0] * (length - 1), None, 1), (n + 2, [nan] * length, None, 1),
           (n + 3, [float("inf")] * length, None, 1), (n + 4, [], None, 1), (n + 5, [1.0], None, 1)]
    return spark.createDataFrame(rows + odd, SCHEMA), vectors.astype(np.float32).astype(float)


def empty(spark):
    return integer_vectors(spark.createDataFrame([], SCHEMA), 8)


def test_only_whole_vectors_of_the_common_length_take_part(spark):
    df, vectors = made_up(spark, 40)
    rows, length = integer_vectors(df, 8)
    assert length == 6 and rows.columns == df.columns
    got = {r["vec_id"]: r["x"] for r in rows.collect()}
    assert got == {i: [int(v) for v in row] for i, row in enumerate(np.floor(8 * vectors))}


def test_blocks_hold_every_row_once(spark):
    rows = spark.range(5000).select(F.col("id").alias("vec_id"), F.array("id", -F.col("id")).alias("x"))
    blocks = pack_blocks(rows, 2, "vec_id").collect()
    assert max(len(b["ids"]) for b in blocks) <= 2048
    found = {i: tuple(x) for b in blocks for i, x in zip(b["ids"], unpack(bytes(b["x"]), 2).tolist())}
    assert found == {i: (i, -i) for i in range(5000)}


def test_number_types_are_exact():
    assert exact_type(2 ** 24 - 1) is np.float32
    assert exact_type(2 ** 24) is np.float64
    assert exact_type(2 ** 53) is np.int64
    with pytest.raises(OverflowError):
        exact_type(2 ** 63)


def test_components_are_those_of_the_distinct_rows(spark):
    df, vectors = made_up(spark, 60)
    rows, length = integer_vectors(df, 8)
    model = whitening.fit_whitening(rows, length, 4)
    distinct = np.unique(np.floor(8 * vectors), axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert model.n == len(distinct)
    np.testing.assert_allclose(model.variances, variances[::-1][:4], rtol=1e-12)
    np.testing.assert_allclose(model.explained, variances[::-1][:4] / variances.sum(), rtol=1e-12)
    np.testing.assert_allclose(np.abs((model.components * directions[:, ::-1][:, :4]).sum(0)), 1, rtol=1e-12)
    assert model.identity_error < 1e-12
    out = rows.select("vec_id", whitening.whitened(F.col("x"), model).alias("w")).collect()
    want = (np.floor(8 * vectors) - distinct.mean(0)) @ model.components / np.sqrt(model.variances)
    np.testing.assert_allclose([r["w"] for r in sorted(out)], want, atol=1e-10)


def test_equal_variances_and_flat_directions(spark):
    """All corners of a square in the first two of four entries: two equal
    variances, of which one start direction finds only one, and two of zero."""
    corners = [(i, [a, b, 3.0, 0.0], None, 0) for i, (a, b) in enumerate([(0.0, 0.0), (0.0, 2.0), (2.0, 0.0), (2.0, 2.0)])]
    rows, length = integer_vectors(spark.createDataFrame(corners, SCHEMA), 1)
    model = whitening.fit_whitening(rows, length)
    np.testing.assert_allclose(model.variances, [1, 1])
    assert model.identity_error < 1e-12


def test_one_vector_or_none_has_no_components(spark):
    one, length = integer_vectors(spark.createDataFrame([(1, [1.0, 2.0], None, 0)] * 3, SCHEMA), 1)
    for rows, size, n in ((one, length, 1), (*empty(spark), 0)):
        model = whitening.fit_whitening(rows, size)
        assert model.n == n and len(model.variances) == 0
        assert all(r["w"] == [] for r in rows.select(whitening.whitened(F.col("x"), model).alias("w")).collect())


def plain_codebooks(x, parts, entries, rounds):
    cut = x.reshape(len(x), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()

    def assigned():
        distances = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        return distances.argmin(2), distances.min(2).sum(1)

    for _ in range(rounds):
        codes, _ = assigned()
        for p in range(parts):
            for e in range(books.shape[1]):
                members = cut[codes[:, p] == e, p]
                if len(members):
                    books[p, e] = members.sum(0) // len(members)
    return books, *assigned()


def test_codebooks_equal_plain_rounds(spark):
    df, vectors = made_up(spark, 400)
    rows, length = integer_vectors(df, 8)
    books, codes, errors = plain_codebooks(np.floor(8 * vectors).astype(int), 3, 16, 4)
    got = codebooks.fit_codebooks(rows.repartition(5), length, parts=3, entries=16)
    np.testing.assert_array_equal(got, books)
    out = sorted(rows.select("vec_id", codebooks.encode(F.col("x"), length, got).alias("c")).select("vec_id", "c.*").collect())
    np.testing.assert_array_equal([r["codes"] for r in out], codes)
    np.testing.assert_array_equal([r["error"] for r in out], errors)


def test_codebooks_of_few_rows_and_none(spark):
    df, vectors = made_up(spark, 4)
    rows, length = integer_vectors(df, 8)
    books = codebooks.fit_codebooks(rows, length, parts=4)
    assert books.shape == (4, 4, 2)  # six entries make four parts of two, the last filled up
    out = rows.select(codebooks.encode(F.col("x"), length, books).alias("c")).select("c.error").collect()
    assert [r["error"] for r in out] == [0] * 4
    assert codebooks.fit_codebooks(*empty(spark)).shape[1] == 0


def plain_top_k(x, asked, k):
    found = []
    for q in asked:
        scores = x @ x[q]
        others = [int(i) for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:k]
        found += [(q, rank, i, int(scores[i])) for rank, i in enumerate(others, 1)]
    return sorted(found)


@pytest.mark.parametrize(("n", "k", "parts"), [(300, 5, 2), (300, 3, 3), (4, 5, 2), (1, 5, 2)])
def test_search_equals_all_scores(spark, n, k, parts):
    df, vectors = made_up(spark, n)
    rows, length = integer_vectors(df, 8)
    got = topk.exact_top_k(rows.repartition(4), length, F.col("vec_id") % 7 == 0, k, parts=parts)
    assert sorted(map(tuple, got.collect())) == plain_top_k(np.floor(8 * vectors).astype(int), range(0, n, 7), k)


def test_search_without_rows_or_ids(spark):
    rows, length = empty(spark)
    assert topk.exact_top_k(rows, length, F.lit(True)).collect() == []
    nameless = spark.createDataFrame([(None, [1.0], None, 0), (1, [1.0], None, 0), (2, [-1.0], None, 0)], SCHEMA)
    got = topk.exact_top_k(*integer_vectors(nameless, 1), F.lit(True))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, -1), (2, 1, 1, -1)]


def test_sums_over_blocks_need_no_shuffle(spark):
    context = spark.sparkContext
    blocks = context.parallelize([np.arange(4, dtype="<i8").tobytes()] * 20, 40)
    context.setJobGroup("block sums", "")
    try:
        total = whitening._sum_blocks(blocks, 2, lambda x: x.sum(0))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    jobs = status.getJobIdsForGroup("block sums")
    assert total.tolist() == [40, 80]
    assert [len(status.getJobInfo(job).stageIds) for job in jobs] == [1]
    assert whitening._sum_blocks(context.parallelize([], 3), 2, lambda x: x.sum(0)) is None
