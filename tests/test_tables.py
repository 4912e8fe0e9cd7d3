"""Loading tables: partitions stay small however a table is stored."""

from __future__ import annotations

from bitext.plans import tables


def test_few_large_files_become_partitions_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "PARTITION_ROWS", 10)
    spark.range(1000).coalesce(1).write.parquet(str(tmp_path / "train_pairs.parquet"))
    got = tables.table(spark, str(tmp_path), tables.TRAIN)
    assert got.rdd.getNumPartitions() == 100 and got.count() == 1000
