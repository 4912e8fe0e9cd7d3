"""Jobs on the finished corpus: translations of one English sentence into
several languages, and datasets taken out again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.functions.ids import ERROR_LANG, source_lang
from bitext.functions.text import fingerprint
from bitext.operators import prepare as P
from bitext.operators.catalog import superseded_ids
from bitext.operators.common import count_small, materialize, maybe_broadcast, scratch_path
from bitext.plans.tables import HELDOUT, LISTING, TRAIN, table
from bitext.sources.files import write_stage


def build_multiway_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared pairs whose English sentence has translations into several
    languages: the base for pairs without English."""
    return multiway_pairs(P.prepare_untokenized(table(spark, data_dir, TRAIN), table(spark, data_dir, HELDOUT)))


def multiway_pairs(prepared: DataFrame) -> DataFrame:
    """(pair_id, lang, src, eng, langs): the pairs whose English occurs, letter
    by letter, with `langs` of two or more source languages. Rows of malformed
    dids and of English on both sides don't take part."""
    lang = source_lang(F.col("did"))
    rows = materialize(prepared.select("pair_id", lang.alias("lang"), "src", "eng").where(~lang.isin(ERROR_LANG, "eng")))
    # Languages are counted by digest, so no sentence is shuffled for them.
    by_lang = rows.select(fingerprint(F.col("eng")).alias("_digest"), "lang").distinct()
    shared, n = count_small(by_lang.groupBy("_digest").agg(F.count(F.lit(1)).alias("langs")).where("langs > 1"))
    return (rows.withColumn("_digest", fingerprint(F.col("eng"))).join(maybe_broadcast(shared, n), "_digest")
            .select("pair_id", "lang", "src", "eng", "langs"))


def withdraw_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take superseded dataset versions out of the prepared corpus; returns the
    pairs that they had given, and what replaces each."""
    old = superseded_ids(table(spark, data_dir, LISTING))
    return run_withdraw(table(spark, data_dir, TRAIN), table(spark, data_dir, HELDOUT), old, scratch_path(spark, "withdrawn"))


def run_withdraw(train: DataFrame, heldout: DataFrame, old: DataFrame, out_dir: str) -> DataFrame:
    """Write the untokenized corpus without the datasets `old` (did) as
    ``corpus`` (pair_id, did, src, eng), and as ``withdrawn`` (pair_id, did,
    new_pair_id, new_did) the pairs that it lost, each with the pair that now
    stands for the same text, if any. Returns the latter as stored.

    One grouping by text finds both the first pair of all datasets and the
    first of those that stay.
    """
    old, n = count_small(old.select("did", F.lit(True).alias("_old")).distinct())
    good = P.prepare_rows(train, heldout).join(maybe_broadcast(old, n), "did", "left")
    key = P.dedupe_key(F.col("did"), F.col("pair_id"))
    groups = materialize(good.groupBy("src", "eng").agg(F.min(key).alias("first"), F.min(F.when(F.col("_old").isNull(), key)).alias("live")))
    write_stage(groups.where("live is not null").select("live.pair_id", "live.did", "src", "eng"), f"{out_dir}/corpus")
    # The first pair went if it isn't the first of those that stay.
    gone = groups.where(F.col("live").isNull() | (F.col("live.pair_id") != F.col("first.pair_id")))
    return write_stage(gone.select("first.pair_id", "first.did", F.col("live.pair_id").alias("new_pair_id"),
                                   F.col("live.did").alias("new_did")), f"{out_dir}/withdrawn")
