"""Structured Streaming versions of the corpus jobs.

Each function starts a streaming query on a given stream of rows, writes
its tables under `out_dir` and keeps progress in `checkpoint`; a restarted
query resumes from the checkpoint.

Preparation and ingest store every micro-batch as a new version and never
change stored rows. A stop in the middle of a write leaves a version without
its completion marker, which readers skip and the restarted query writes
again. `prepared_pairs`, `ingested_pairs` and `alignment_errors` read the
current state of the tables.

* language counts: a streaming aggregation in complete mode; its state is one
  row per language.
* preparation: cleaning, the cleaned-text rules and a stream-static anti join
  with the held-out digests. A batch stores one row per cleaned pair. Which
  row of a pair survives is a minimum, so versions merge in any order.
* ingest: a batch stores its lines by dataset, adds its line counts to those
  so far, and pairs the datasets it touched whose two files now agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bitext.functions import rules as R
from bitext.functions.ids import source_lang
from bitext.functions.text import token_count
from bitext.operators import ingest as I
from bitext.operators import prepare as P
from bitext.operators.common import count_small, materialize, maybe_broadcast
from bitext.sources.files import complete_versions, read_versions, write_version

PREPARED = "pair_id long, did string, src string, eng string"
LINES = "line_no long, text string, side string, did string"
PAIRS = "did string, line_no long, src string, eng string"
DATASETS = "did string, src_lines long, eng_lines long, pairs_version string"

# Batches after which the prepared table is merged into one version.
MERGE_EVERY = 50


def _start(df_writer, checkpoint: str, once: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w
    return w.start()


def language_counts(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running sentences and token sums per source language."""
    counts = stream.select(source_lang(F.col("did")).alias("lang"), token_count(F.col("src")).alias("s"),
                           token_count(F.col("eng")).alias("e")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("sentences"), F.sum("s").alias("src_toks"), F.sum("e").alias("eng_toks"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    return _start(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint, once)


def prepare(stream: DataFrame, heldout: DataFrame, out_dir: str, checkpoint: str,
            once: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Keep the untokenized preparation of all rows so far under `out_dir`.

    `prepared_pairs` reads it. Every `merge_every` batches the versions are
    merged into one; the merged versions stay until their owner removes them.
    """
    out_dir = out_dir.rstrip("/")
    cleaned = P.clean_pairs(stream.select("pair_id", "did", "src", "eng"))
    good = P.apply_rules(cleaned, R.clean_text_rules(F.col("src"), F.col("eng")))
    good = P.decontaminate(good, P.heldout_digests(P.clean_pairs(heldout.select("src", "eng"))))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(P.dedupe_pairs(batch), f"{out_dir}/batches", batch_id)
        if (batch_id + 1) % merge_every == 0:
            write_version(prepared_pairs(batch.sparkSession, out_dir), f"{out_dir}/merged", batch_id)

    return _start(good.writeStream.foreachBatch(sink), checkpoint, once)


def prepared_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The prepared table of a `prepare` stream: one row per cleaned pair."""
    out_dir = out_dir.rstrip("/")
    merged = complete_versions(spark, f"{out_dir}/merged")
    last = max(merged, default=-1)
    newer = [v for n, v in complete_versions(spark, f"{out_dir}/batches").items() if n > last]
    rows = read_versions(spark, f"{out_dir}/batches", newer, PREPARED)
    if merged:
        rows = rows.unionByName(read_versions(spark, f"{out_dir}/merged", [merged[last]], PREPARED))
    return P.dedupe_pairs(rows)


def _datasets(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Line counts of every dataset and the version that holds its pairs (null
    while its files disagree), as of the last finished batch."""
    path = f"{out_dir}/datasets"
    done = [v for n, v in complete_versions(spark, path).items() if before is None or n < before]
    return read_versions(spark, path, done[-1:], DATASETS).drop("version")


def ingest(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Pair dataset files as their lines arrive, in any number of batches.

    `ingested_pairs` and `alignment_errors` read the results. A dataset that
    gets more lines after it was paired is paired again, and the newer pairs
    replace the older ones.
    """
    out_dir = out_dir.rstrip("/")
    lines_path = f"{out_dir}/lines"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = materialize(batch.select("file_path", "line_no", "text"))
        write_version(I.file_sides(batch).select("line_no", "text", "side", "did"), lines_path, batch_id, ["did"])
        new = I.dataset_line_counts(batch).withColumn("touched", F.lit(True))
        old = _datasets(spark, out_dir, before=batch_id).withColumn("touched", F.lit(False))
        counts = materialize(new.unionByName(old, allowMissingColumns=True).groupBy("did").agg(
            F.sum("src_lines").alias("src_lines"), F.sum("eng_lines").alias("eng_lines"),
            F.max("pairs_version").alias("pairs_version"), F.max("touched").alias("touched")))
        agree = (F.col("src_lines") == F.col("eng_lines")) & (F.col("src_lines") > 0)
        # As many names as dataset files arrived in this batch; as literals they prune the folders read.
        ready = [r.did for r in counts.where(agree & F.col("touched")).select("did").collect()]
        stored = [v for n, v in complete_versions(spark, lines_path).items() if n <= batch_id]
        lines = read_versions(spark, lines_path, stored, LINES).where(F.col("did").isin(ready))
        version = write_version(I.join_sides(lines), f"{out_dir}/pairs", batch_id)
        paired = F.when(~F.col("touched"), F.col("pairs_version")).when(agree, F.lit(version))
        write_version(counts.select("did", "src_lines", "eng_lines", paired.alias("pairs_version")),
                      f"{out_dir}/datasets", batch_id)

    return _start(stream.writeStream.foreachBatch(sink), checkpoint, once)


def ingested_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """(did, line_no, src, eng) of every dataset whose two files agree so far."""
    out_dir = out_dir.rstrip("/")
    current, n = count_small(_datasets(spark, out_dir).where(F.col("pairs_version").isNotNull()).select(
        "did", F.col("pairs_version").alias("version")))
    versions = [r.version for r in current.select("version").distinct().collect()]
    pairs = read_versions(spark, f"{out_dir}/pairs", versions, PAIRS)
    return pairs.join(maybe_broadcast(current, n), ["did", "version"], "left_semi").drop("version")


def alignment_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    """(did, src_lines, eng_lines) of the datasets whose files disagree so far."""
    return _datasets(spark, out_dir.rstrip("/")).where(F.col("src_lines") != F.col("eng_lines")).drop("pairs_version")
