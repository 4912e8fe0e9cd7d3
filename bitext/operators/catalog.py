"""Dataset catalog: recipes, recipe coverage and the latest-version rule.

A recipe lists dataset ids for its train, dev and test splits. The catalog
(one row per recipe, split and id) is a small dimension: it is counted and
broadcast into joins with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from bitext.operators.common import count_small, maybe_broadcast

SPLITS = ("train", "dev", "test")


def recipe_catalog(recipes: DataFrame) -> DataFrame:
    """(recipe_id, split, did) for every id listed; a null list lists nothing."""
    parts = [recipes.select("recipe_id", F.lit(s).alias("split"),
                            F.explode(F.coalesce(F.col(s), F.array().cast("array<string>"))).alias("did"))
             for s in SPLITS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("did").isNotNull())


def select_recipe(train: DataFrame, heldout: DataFrame, recipes: DataFrame, recipe_id: str) -> DataFrame:
    """Rows of the datasets a recipe lists, labelled with the list's split.

    Train rows match the train list, held-out rows the dev and test lists; an
    id in two lists gives its rows once per list.
    """
    cat = recipe_catalog(recipes.where(F.col("recipe_id") == recipe_id)).select("split", "did").distinct()
    cat, n = count_small(cat)
    cat = maybe_broadcast(cat, n)
    cols = ["pair_id", "split", "did", "src", "eng"]
    t = train.join(cat.where(F.col("split") == "train"), "did").select(*cols)
    h = heldout.join(cat.where(F.col("split") != "train"), "did").select(*cols)
    return t.unionByName(h)


def recipe_coverage(train: DataFrame, heldout: DataFrame, recipes: DataFrame) -> DataFrame:
    """Per recipe and split: ids listed, present, missing, and matching rows.

    Rows are counted per id once (one aggregation per table), then joined to
    the small catalog.
    """
    cat = recipe_catalog(recipes).distinct()
    train_counts = train.groupBy("did").agg(F.count(F.lit(1)).alias("rows")).withColumn("tbl", F.lit("train"))
    held_counts = heldout.groupBy("did").agg(F.count(F.lit(1)).alias("rows")).withColumn("tbl", F.lit("heldout"))
    counts = train_counts.unionByName(held_counts).where(F.col("did").isNotNull())
    cat = cat.withColumn("tbl", F.when(F.col("split") == "train", "train").otherwise("heldout"))
    joined = cat.join(counts, ["tbl", "did"], "left")
    per = joined.groupBy("recipe_id", "split").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count("rows").alias("present"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
    grid = recipes.select("recipe_id", F.explode(F.array(*[F.lit(s) for s in SPLITS])).alias("split")).distinct()
    out = grid.join(per, ["recipe_id", "split"], "left").fillna(0, ["listed", "present", "rows"])
    return out.select("recipe_id", "split", F.col("listed").cast("long"), F.col("present").cast("long"),
                      (F.col("listed") - F.col("present")).cast("long").alias("missing"),
                      F.col("rows").cast("long"))


def latest_versions(listing: DataFrame, order: str = "seq") -> DataFrame:
    """Of each run of adjacent rows (in `order`) of one dataset, keep the last.

    Two rows are the same dataset when group_name, name, lang1 and lang2 are
    equal; versions are never compared. A row is kept when the next row in
    the listing is another dataset or there is none. The listing is a small
    fixed dimension, so the window over it in one partition is bounded.
    """
    w = Window.orderBy(order)
    key = F.struct("group_name", "name", "lang1", "lang2")
    nxt = F.lead(key).over(w)
    return listing.withColumn("_next", nxt).where(
        F.col("_next").isNull() | (F.col("_next") != key)).drop("_next")


def superseded_ids(listing: DataFrame) -> DataFrame:
    """The dids of older versions only: never the last row of such a run."""
    latest = latest_versions(listing).select("did")
    return listing.select("did").distinct().join(latest, "did", "left_anti")


def restrict_to_listing(train: DataFrame, kept_listing: DataFrame) -> DataFrame:
    """Training rows whose did is the did of a kept listing row."""
    ids, n = count_small(kept_listing.select("did").distinct())
    return train.join(maybe_broadcast(ids, n), "did", "left_semi")
