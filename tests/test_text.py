"""White space in texts, and which texts the slower rules leave alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from bitext.functions.text import split_tokens, squeeze_space


def test_any_white_space_parts_words(spark):
    texts = ["a b", " a  b ", "a\tb\n", "a\x1cb", "a\u00a0 \u3000b", "\u2028a\x85b", "a b\x1f"]
    df = spark.createDataFrame([(t,) for t in [*texts, "", " \t", None]], "t string")
    got = df.select(split_tokens(F.col("t")).alias("words"), squeeze_space(F.col("t")).alias("text")).collect()
    assert [tuple(r) for r in got] == [(["a", "b"], "a b")] * len(texts) + [([], "")] * 3
