"""Preparation jobs on made-up rows with results worked out by hand."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from bitext.functions import text as text_functions
from bitext.operators import prepare as P
from bitext.plans import prepare_jobs, report_jobs

# Source, English, and the rule that rejects the pair first.
REJECTED = [
    (None, "word", "empty"), (" \t", "word", "empty"), ("same", " same ", "copy"), ("x" * 1024, "y" * 1024, "too_long"),
    ("abcde", "f" * 26, "ratio"), ("see http now", "other text", "link"), ("some text", "an href here", "link"),
    ("latin", "abcЖ", "non_latin"), ("held out", "new text", "heldout"), ("new text", "out held", "heldout"),
]
KEPT = [("x" * 1023, "y" * 1023), ("abcde", "f" * 25), ("see Http now", "other text"), ("latin", "abcdЖ")]
HELDOUT = [("held  out", "never"), (None, "out&#32;held")]


@pytest.fixture()
def corpus(spark, scratch):
    """A folder with the pairs above, a repeat of the last kept one and the held-out sentences."""
    pairs = [(s, e) for s, e, _ in REJECTED] + KEPT + KEPT[-1:]
    train = [(i, "a-b-1-deu-eng", s, e) for i, (s, e) in enumerate(pairs)]
    held = [(100 + i, "dev-b-1-deu-eng", s, e) for i, (s, e) in enumerate(HELDOUT)]
    for name, rows in (("train_pairs", train), ("heldout_pairs", held)):
        spark.createDataFrame(rows, "pair_id long, did string, src string, eng string").write.parquet(
            os.path.join(scratch, f"{name}.parquet"))
    return scratch


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def test_each_rule_rejects_from_its_limit_on(spark, corpus):
    got = {r["reason"]: r["rows"] for r in report_jobs.filter_rejection_profile(spark, corpus).collect()}
    assert got == Counter(reason for _, _, reason in REJECTED) | {"kept": len(KEPT), "duplicate": 1}


def test_untokenized_preparation_keeps_the_good_pairs(spark, corpus):
    got = _rows(prepare_jobs.prepare_train_untokenized(spark, corpus), ["src", "eng"])
    assert sorted(got) == sorted(KEPT)


def test_decontamination_removes_held_out_sides_only(spark, corpus):
    got = {r["pair_id"] for r in prepare_jobs.decontaminate_pairs(spark, corpus).collect()}
    held = {i for i, (_, _, reason) in enumerate(REJECTED) if reason == "heldout"}
    assert got & set(range(2, 15)) == set(range(2, 15)) - held


def test_clean_pairs_on_made_up_rows(spark):
    rows = [(1, "a  b\t", "&amp;lt;x&gt; ﬁ"), (2, None, "\u3000½"), (3, "&copy 2", "")]
    df = spark.createDataFrame(rows, "pair_id long, src string, eng string")
    got = {r["pair_id"]: (r["src"], r["eng"]) for r in P.clean_pairs(df).collect()}
    assert got == {1: ("a b", "&lt;x> fi"), 2: ("", "1\u20442"), 3: ("© 2", "")}


def test_numbers_and_nulls_flatten_for_text_files(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "a int, b int")
    assert [r[0] for r in df.orderBy("a").select(text_functions.flatten_for_tsv(df["b"])).collect()] == ["", "5"]


def test_heldout_preparation_keeps_every_row(spark, odd_dir):
    heldout = spark.read.parquet(f"{odd_dir}/heldout_pairs.parquet")
    out = P.prepare_heldout(heldout)
    assert out.count() == heldout.count()
    assert set(out.columns) == {"pair_id", "did", "src_tok", "eng_tok", "src", "eng"}
    assert out.where("did is null or src is null or eng is null").count() == 0


def test_dedupe_keeps_smallest_did_then_id(spark):
    rows = [(5, "d1", "x", "y"), (3, "d2", "x", "y"), (4, None, "x", "y"), (9, "d1", "x", "z")]
    df = spark.createDataFrame(rows, "pair_id long, did string, src string, eng string")
    got = sorted((r["pair_id"], r["did"]) for r in P.dedupe_pairs(df).collect())
    # A null did sorts before any text, so row 4 survives its group.
    assert got == [(4, None), (9, "d1")]


def test_packed_dedupe_equals_struct_dedupe(spark):
    # Made-up rows: a null did, dids that differ past ASCII (code-point order),
    # negative ids and the two ends of the bigint range.
    big, small = 2 ** 63 - 1, -(2 ** 63)
    rows = [(big, "é", "x", "y"), (small, "z", "x", "y"), (7, "e", "x", "y"),
            (-1, None, "p", "q"), (small, None, "p", "q"), (0, "ü", "p", "q"),
            (big, "d\u00ff", "m", "n"), (3, "d\u0100", "m", "n"), (2, None, "k", "")]
    df = spark.createDataFrame(rows, "pair_id long, did string, src string, eng string")
    cols = ["src", "eng", "pair_id", "did", "copies"]
    packed = sorted(_rows(P.dedupe_pairs(df, with_copies=True, dids=df), cols))
    struct = sorted(_rows(P.dedupe_pairs(df, with_copies=True), cols))
    assert packed == struct
    want = {}
    for pid, did, src, eng in rows:
        key = (did is not None, did or "", pid)
        best, n = want.get((src, eng), (None, 0))
        want[(src, eng)] = (min(best, key) if best else key, n + 1)
    assert packed == sorted((s, e, k[2], [r[1] for r in rows if r[0] == k[2] and (r[2], r[3]) == (s, e)][0], n)
                            for (s, e), (k, n) in want.items())
