"""Shared plan helpers: materializing small derived tables and size-checked
broadcast joins.

Broadcasting is only chosen after the rows of the small side are counted (or
bounded by the caller). Beyond the bound the join is left to Spark, which
shuffles both sides by the join key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in rows, that is ever broadcast. Join keys here are
# short (16-byte digests, ids), so this keeps a hash table well under 100 MB.
MAX_BROADCAST_ROWS = 2_000_000


def checkpoint_dir(spark) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage.

    With a checkpoint folder configured the rows go there (they survive the
    loss of executors); otherwise they are persisted in memory and on disk,
    which Spark recomputes from lineage if an executor is lost.
    """
    spark = df.sparkSession
    d = checkpoint_dir(spark)
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def count_small(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a derived table and return it with its exact row count."""
    m = materialize(df)
    return m, m.count()


def maybe_broadcast(small: DataFrame, n_rows: int | None,
                    max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the small side is known to fit."""
    if n_rows is not None and n_rows <= max_rows:
        return F.broadcast(small)
    return small


def number_rows(df: DataFrame, order_by, out_col: str) -> DataFrame:
    """Number rows 0..n-1 in `order_by` order, without a one-partition window.

    The rows are range-partitioned and sorted, then materialized with their
    partition id and in-partition position. A running sum of per-partition
    counts (one row per partition) gives each partition's first number. The
    numbering depends only on the order, not on how the input was split;
    `order_by` should be unique for a fully determined result.
    """
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    ordered = materialize(df.orderBy(*cols).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")))
    from pyspark.sql import Window
    parts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_min"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_pid", "_min", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    parts, n = count_small(parts)
    out = ordered.join(maybe_broadcast(parts, n), "_pid")
    return out.select(*df.columns, (F.col("_off") + F.col("_mid") - F.col("_min")).alias(out_col))


def scratch_path(spark, name: str) -> str:
    """A new folder for a job's written outputs under the session's shared
    checkpoint folder (or, without one, its warehouse folder)."""
    import uuid

    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
