"""Each row rule on both sides of its limit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bitext.functions import rules as R

DID = "Corpus-books-1-deu-eng"


def words(n: int) -> str:
    return " ".join(["w"] * n)


@pytest.mark.parametrize("rule, kept, rejected", [
    (lambda src, eng: R.bad_did(src), [(DID, "")], [("Corpus-books-deu-eng", ""), (DID + "-x", ""), ("", ""), (None, "")]),
    (R.tokenizer_failed, [("a <TOKERR>", "b"), (None, "b")], [("<TOKERR>a", "b"), ("a", "<TOKERR>")]),
    (R.too_many_tokens, [(words(511), words(512)), (None, None)], [(words(512), "b"), ("a", words(513))]),
    (R.has_long_token, [("x" * 64 + " " + "y" * 64, "é" * 64), (None, "b")], [("a " + "x" * 65, "b"), ("a", "é" * 65 + " b")]),
    (R.is_bare_url, [("http://a b", "see http://a"), (None, "HTTP://a")], [("http://a", "b"), ("a", "https://b")]),
    (R.has_link_residue, [("a", "b"), ("ahref", "HTTP")],
     [("a http : b", "c"), ("a", "b href"), ("", "b"), ("a", None), ("<TOKERR>a", "b")]),
], ids=["did", "tokenizer", "tokens", "token length", "bare link", "link residue"])
def test_rule_limits(spark, rule, kept, rejected):
    rows = [(i, *pair) for i, pair in enumerate(kept + rejected)]
    got = spark.createDataFrame(rows, "id int, src string, eng string").select("id", rule(F.col("src"), F.col("eng")).alias("hit")).orderBy("id").collect()
    assert [r.hit for r in got] == [False] * len(kept) + [True] * len(rejected)
