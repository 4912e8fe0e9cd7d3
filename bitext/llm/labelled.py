"""Bounded samples of labelled documents, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_ids(rows: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """At most `max_rows` rows, those whose ids have the smallest hashes; rows without an id are left out.

    The choice depends on the ids alone, so it is the same in every run. Hashes
    are spread evenly, so a bound from the row count leaves about twice as many
    rows as needed to be sorted, whatever the size of the table.
    """
    rows = rows.where(F.col(id_col).isNotNull())
    share = (2 * max_rows + 100) / max(1, rows.select(id_col).count())
    if share < 1:
        rows = rows.where(F.xxhash64(id_col) < F.lit(int(share * 2 ** 64) - 2 ** 63))
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(max_rows)


def sample_labelled(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int,
                    id_col: str = "doc_id") -> DataFrame:
    """The documents that have a label, with it as the column `label`; of more
    than `max_rows`, those whose ids have the smallest hashes.

    Rows without an id or a label are left out; of repeated ids in `labels`,
    the largest label counts.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).dropna()
    chosen = sample_ids(known, "_id", max_rows).groupBy("_id").agg(F.max("_label").alias("_label"))
    return (docs.join(F.broadcast(chosen), docs[id_col] == F.col("_id"))
            .select(*[docs[c] for c in docs.columns if c != "label"], F.col("_label").alias("label")))
