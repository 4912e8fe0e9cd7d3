"""Recipe selection and word-type F1, with results worked out by hand. All rows are made up for the test."""

from __future__ import annotations

import pytest

from bitext.operators.catalog import select_recipe
from bitext.operators.scoring import per_type_f1

PAIR = "pair_id long, did string, src string, eng string"


def test_recipe_picks_its_datasets(spark):
    train = spark.createDataFrame([(1, "a", "s", "e"), (2, "b", "s", "e"), (3, None, "s", "e"), (4, "t", "s", "e")], PAIR)
    heldout = spark.createDataFrame([(5, "a", "s", "e"), (6, "t", "s", "e"), (7, "d", "s", "e")], PAIR)
    recipes = spark.createDataFrame([("r", ["a", "a", None], ["d", "t"], ["t"]), ("other", ["b"], ["a"], None)],
                                    "recipe_id string, train array<string>, dev array<string>, test array<string>")
    got = sorted((r.pair_id, r.split) for r in select_recipe(train, heldout, recipes, "r").collect())
    assert got == [(1, "train"), (6, "dev"), (6, "test"), (7, "dev")]
    assert select_recipe(train, heldout, recipes, "missing").count() == 0


def test_word_type_f1(spark):
    rows = spark.createDataFrame([("x", 1, "a a b", "a b b"), ("x", 2, "c", "a")], "system string, pair_id long, hyp string, ref string")
    got = {r.term: (r.hyp_count, r.ref_count, r.matched, r.precision, r.recall, r.f1) for r in per_type_f1(rows).collect()}
    assert got == {"a": (2, 2, 1, 0.5, 0.5, 0.5), "b": (1, 2, 1, 1.0, 0.5, pytest.approx(2 / 3)), "c": (1, 0, 0, 0.0, None, 0.0)}
