"""Rows dropped by long lists, against Python sets. All rows are made up for the test."""

from __future__ import annotations
from bitext.operators.prepare import decontaminate, dedupe_pairs, dedupe_stored, heldout_digests


def test_decontamination_is_the_same_beyond_the_broadcast_limit(spark):
    texts = [f"s{i}" for i in range(300)] + ["", None]
    train = spark.createDataFrame([(i, s, f"e{i % 50}") for i, s in enumerate(texts)], "pair_id long, src string, eng string")
    heldout = spark.createDataFrame([("s3", "e7"), ("e9", "s299"), ("x", "y")], "src string, eng string")
    digests = heldout_digests(heldout)
    small, large = (sorted(r.pair_id for r in decontaminate(train, digests, n).collect()) for n in (1000, 1))
    assert small == large == [i for i, s in enumerate(texts) if s not in ("s3", "s299") and i % 50 not in (7, 9)]


def test_stored_rows_are_deduplicated_alike(spark):
    dids = ["b", "a", None, "é"]
    rows = [(i - 50, dids[i % 4] if i % 3 else "c", f"s{i % 17}", f"e{i % 5}" if i % 11 else "") for i in range(400)]
    df = spark.createDataFrame(rows, "pair_id long, did string, src string, eng string")
    columns = ["pair_id", "did", "src", "eng"]
    want = sorted(map(str, dedupe_pairs(df).select(columns).collect()))
    for limit in (1000, 1):
        assert sorted(map(str, dedupe_stored(df, limit).select(columns).collect())) == want
    assert dedupe_stored(df.limit(0)).count() == 0
