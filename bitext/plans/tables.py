"""Loading the corpus tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table. Jobs select only the columns
they need, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRAIN = "train_pairs"
HELDOUT = "heldout_pairs"
ALIGNED = "aligned_lines"
TRANSLATIONS = "translations"
LISTING = "dataset_listing"
RECIPES = "recipes"
VOCAB = "subword_vocab"

# Tables whose rows feed per-row work (cleaning, tokenizing, scoring) and so
# should occupy every core even when stored as a single Parquet row group.
SPREAD = {TRAIN, HELDOUT, ALIGNED, TRANSLATIONS}
# Rows of one partition when a table is redistributed; some 70 MB of sentence pairs.
PARTITION_ROWS = 200_000


def partitions_for(df: DataFrame, least: int) -> int:
    """As many partitions as keep each at `PARTITION_ROWS` rows, `least` at least."""
    return max(least, -(-df.count() // PARTITION_ROWS))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer splits than the session has cores.

    A large input already has many more splits than cores and is returned
    unchanged, so this never adds a shuffle at scale; a thin input (one file,
    one row group) is redistributed once so that per-row work runs in
    parallel, in partitions of bounded size. Column pruning and filters still
    reach the scan below it.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(partitions_for(df, want))
    return df


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if name in SPREAD else df
