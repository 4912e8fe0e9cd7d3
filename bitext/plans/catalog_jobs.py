"""Catalog jobs: recipe selection and coverage, and the latest-version rule
of the dataset listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bitext.operators.catalog import latest_versions, recipe_coverage, restrict_to_listing, select_recipe
from bitext.plans.tables import HELDOUT, LISTING, RECIPES, TRAIN, table

MAIN_RECIPE = "multi-to-eng-main"

# The latest-version rule in SQL: a listing row survives when the next row
# in seq order is another dataset or there is none.
LATEST_VERSIONS_SQL = """
SELECT seq, did, group_name, name, version, lang1, lang2
FROM (
  SELECT *,
         LEAD(seq) OVER w AS next_seq,
         LEAD(group_name) OVER w AS next_group,
         LEAD(name) OVER w AS next_name,
         LEAD(lang1) OVER w AS next_lang1,
         LEAD(lang2) OVER w AS next_lang2
  FROM dataset_listing
  WINDOW w AS (ORDER BY seq)
)
WHERE next_seq IS NULL
   OR NOT (next_group = group_name AND next_name = name AND next_lang1 = lang1 AND next_lang2 = lang2)
"""


def select_recipe_datasets(spark: SparkSession, data_dir: str, recipe_id: str = MAIN_RECIPE) -> DataFrame:
    """Training and held-out rows of the datasets the recipe lists, labelled
    train, dev or test."""
    return select_recipe(table(spark, data_dir, TRAIN), table(spark, data_dir, HELDOUT),
                         table(spark, data_dir, RECIPES), recipe_id)


def recipe_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipe and split: listed, present and missing ids and their rows."""
    return recipe_coverage(table(spark, data_dir, TRAIN).select("did"),
                           table(spark, data_dir, HELDOUT).select("did"), table(spark, data_dir, RECIPES))


def latest_dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing without older versions: the last row of each run of
    adjacent rows of one dataset."""
    return latest_versions(table(spark, data_dir, LISTING)).select(
        "seq", "did", "group_name", "name", "version", "lang1", "lang2")


def train_from_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the datasets that survive the latest-version rule."""
    kept = latest_versions(table(spark, data_dir, LISTING))
    return restrict_to_listing(table(spark, data_dir, TRAIN), kept).select("pair_id", "did", "src", "eng")
