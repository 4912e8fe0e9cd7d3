"""From raw documents to tokens: the stages of a training corpus.

Each stage takes a session, the documents that the one before it has kept and
the folder of the other tables. Its result is written as Parquet and read
again as the next stage's documents. All stages but the last return the
columns of the documents.

Decisions hold for single rows: null ids, ids shared by several documents and
repeated rows are judged like any others. Null texts count as empty, and an
empty table stays empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.llm import bpe, cotraining, exact, jobs, mixing, simhash
from bitext.operators.common import materialize, scratch_path


def _keyed(docs: DataFrame) -> DataFrame:
    """`docs` with `_key`, which is unique even where ids are null or repeated.

    It starts with doc_id and the content, so that of several rows the same
    one stays in every run; the place in the stored files tells equal rows apart.
    """
    content = [F.col("doc_id"), F.xxhash64(*docs.columns).alias("content")]
    try:
        return docs.withColumn("_key", F.struct(*content, F.xxhash64("_metadata.file_path").alias("file"),
                                                F.col("_metadata.row_index").alias("at")))
    except AnalysisException:  # not read from files, so its rows have no places yet
        return materialize(docs.withColumn("_key", F.struct(*content, F.lit(0).cast("long").alias("file"),
                                                            F.monotonically_increasing_id().alias("at"))))


def _without(keyed: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of `keyed` without those whose keys (column doc_id) are given."""
    gone = materialize(judged.select(F.col("doc_id.file").alias("_file"), F.col("doc_id.at").alias("_at")))
    here = (F.col("_key.file") == F.col("_file")) & (F.col("_key.at") == F.col("_at"))
    return keyed.join(gone, here, "left_anti").drop("_key")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the documents that the quality classifier rejects."""
    model = cotraining.train_quality_model(docs, jobs.table(spark, data_dir, "labels"))
    keyed = _keyed(docs)
    return _without(keyed, cotraining.score_quality(keyed, model, id_col="_key").where("not kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text: the one with the largest id."""
    keyed = _keyed(docs)
    return _without(keyed, exact.exact_duplicates(keyed, "_key", keep="largest").where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the first by id, null ids before others."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, "_key", shingle_words=3, max_bits=3)
    return _without(keyed, groups.where("doc_id <> component_id"))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that the languages reach their target shares. Equal rows are repeated equally often."""
    labelled = jobs.labelled_languages(docs, jobs.table(spark, data_dir, "labels"))
    known = docs.withColumn("_row", F.struct("doc_id", F.xxhash64(*docs.columns).alias("content")))
    mixed = mixing.mix_domains(known, labelled, jobs.LANGUAGE_TARGETS, id_col="_row")
    # Only rows that are not taken exactly once need to meet their documents.
    copies = materialize(mixed.where("copies <> 1").select("doc_id.*", F.col("copies").alias("_copies")).distinct()
                         .withColumnsRenamed({"doc_id": "_id", "content": "_content"}))
    same = (F.col("_row.content") == F.col("_content")) & F.col("_row.doc_id").eqNullSafe(F.col("_id"))
    times = F.coalesce("_copies", F.lit(1))
    return (known.join(copies, same, "left").where(times > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    encoded = bpe.encode_documents(docs.select("doc_id", "text"), jobs.vocabulary("word_bpe_49k.json"))
    return encoded.select("doc_id", "token_ids", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [("quality classifier", drop_low_quality), ("exact dedup", drop_exact_copies),
          ("near dedup", drop_near_copies), ("domain mix", mix_languages), ("encoding", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
