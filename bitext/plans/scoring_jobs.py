"""Scoring jobs over system outputs for held-out pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.functions.text import token_count
from bitext.operators import scoring as S
from bitext.operators.sampling import language_counts
from bitext.plans.tables import HELDOUT, TRAIN, TRANSLATIONS, table


def _tr(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, TRANSLATIONS)


def score_system_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus BLEU, its n-gram precisions and chrF2 per system."""
    return S.score_systems(_tr(spark, data_dir), ["system"])


def bleu_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus BLEU per system and source language."""
    return S.corpus_bleu(_tr(spark, data_dir), ["system", "lang"]).select(
        "system", "lang", "bleu", "bp", "hyp_len", "ref_len")


def chrf_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus chrF2 per system and source language."""
    return S.corpus_chrf(_tr(spark, data_dir), ["system", "lang"])


def type_f1_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro- and micro-averaged word-type F1 per system."""
    return S.type_f1(_tr(spark, data_dir), ["system"]).select(
        "system", "macro_f1", "micro_f1", F.col("types").cast("long"))


def per_type_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system and word type: counts, clipped matches, precision, recall, F1."""
    return S.per_type_f1(_tr(spark, data_dir), ["system"])


def system_ranking_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Systems ranked by corpus BLEU within each source language."""
    bleu = S.corpus_bleu(_tr(spark, data_dir), ["system", "lang"]).select("lang", "system", "bleu")
    return S.rank_systems(bleu, "lang")


def bleu_by_training_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus BLEU per system over languages whose training rows have equally
    many digits, to see whether more training data gives better output."""
    sizes = language_counts(table(spark, data_dir, TRAIN)).select(
        "lang", F.length(F.col("sentences").cast("string")).alias("size_class"))
    sums = S.bleu_sums(_tr(spark, data_dir), ["system", "lang"]).join(sizes, "lang", "left")
    pooled = sums.groupBy("system", F.coalesce("size_class", F.lit(0)).alias("size_class")).agg(
        F.count(F.lit(1)).alias("langs"), *[F.sum(c).alias(c) for c in ["rows", *S.BLEU_SUMS]])
    return pooled.select("system", "size_class", "langs", "rows", S.bleu_columns()[0].alias("bleu"))


def compare_systems_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """BLEU of each two systems on shared sentences, and how often each wins
    on resampled test sets."""
    return S.compare_systems(_tr(spark, data_dir))


def hypothesis_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity counts per system: distinct and repeated rows, null, empty and
    copied outputs, held-out rows it misses, token sums and their ratio."""
    tr = _tr(spark, data_dir)
    total = tr.groupBy("system").agg(F.count(F.lit(1)).alias("_all"))
    d = tr.distinct()
    per = d.groupBy("system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("hyp").isNull()).alias("null_hyp"),
        F.count_if(F.col("hyp") == "").alias("empty_hyp"),
        F.count_if(F.col("hyp") == F.col("ref")).alias("identical"),
        F.sum(token_count(F.col("hyp"))).alias("hyp_tokens"),
        F.sum(token_count(F.col("ref"))).alias("ref_tokens"))
    held_ids = table(spark, data_dir, HELDOUT).select("pair_id").distinct()
    n_held = held_ids.count()
    covered = (d.select("system", "pair_id").distinct().join(held_ids, "pair_id", "left_semi")
               .groupBy("system").agg(F.count(F.lit(1)).alias("_covered")))
    out = per.join(total, "system").join(covered, "system", "left")
    return out.select(
        "system", F.col("rows").cast("long"), (F.col("_all") - F.col("rows")).cast("long").alias("repeated"),
        F.col("null_hyp").cast("long"), F.col("empty_hyp").cast("long"), F.col("identical").cast("long"),
        (F.lit(n_held) - F.coalesce(F.col("_covered"), F.lit(0))).cast("long").alias("missing"),
        F.col("hyp_tokens").cast("long"), F.col("ref_tokens").cast("long"),
        F.when(F.col("ref_tokens") > 0, F.col("hyp_tokens") / F.col("ref_tokens")).alias("len_ratio"))
