"""Reports and profiles over the training pairs: statistics, sampling rates,
rule and rejection profiles, per-dataset profiles, contamination, duplicates
and approximate sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from bitext.functions import rules as R
from bitext.functions.ids import ID_FIELDS, is_valid_did, orient_langs, parse_did, source_lang
from bitext.functions.text import fingerprint, split_tokens
from bitext.operators import prepare as P
from bitext.operators.common import count_small, materialize, maybe_broadcast, number_rows, scratch_path
from bitext.operators.lexicon import word_translations
from bitext.operators.sampling import downsample, language_counts, sampling_rates
from bitext.operators.stats import REPORT_HEADER, stats_report
from bitext.plans.tables import HELDOUT, TRAIN, table
from bitext.sources.files import is_complete, write_pairs, write_single, write_stage, write_stored_aligned


# SQL statements of some reports, for DuckDB over the tables as views.
# WS_CLASS is white space as the jobs define it: Unicode White_Space plus
# U+001C-U+001F (29 code points); a token is a maximal run of anything else.
WS_CLASS = (r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
TOKEN_SQL = "[^" + WS_CLASS[1:] + "+"


def _lang_sql(did: str = "did") -> str:
    """SQL for the source language of a dataset id ('ERROR' when malformed)."""
    return (f"CASE WHEN {did} IS NULL OR len(string_split({did}, '-')) <> 5 THEN 'ERROR' "
            f"ELSE split_part(CASE WHEN starts_with(split_part({did}, '-', 4), 'eng') "
            f"THEN split_part({did}, '-', 5) ELSE split_part({did}, '-', 4) END, '_', 1) END")


def _tokens_sql(col: str) -> str:
    return f"coalesce(len(regexp_extract_all({col}, '{TOKEN_SQL}')), 0)"


LANGUAGE_STATS_SQL = f"""
WITH per_lang AS (
  SELECT {_lang_sql()} AS lang, count(*) AS sentences,
         coalesce(sum({_tokens_sql('src')}), 0) AS src_toks,
         coalesce(sum({_tokens_sql('eng')}), 0) AS eng_toks
  FROM train_pairs GROUP BY 1
)
SELECT 'TOTAL' AS lang, coalesce(sum(sentences), 0)::BIGINT AS sentences,
       coalesce(sum(src_toks), 0)::BIGINT AS src_toks, coalesce(sum(eng_toks), 0)::BIGINT AS eng_toks,
       0 AS rank
FROM per_lang
UNION ALL
SELECT lang, sentences::BIGINT, src_toks::BIGINT, eng_toks::BIGINT,
       (row_number() OVER (ORDER BY sentences DESC, lang))::INT AS rank
FROM per_lang
"""

SAMPLING_RATES_SQL = f"""
SELECT lang, sentences,
       CASE WHEN sentences <= 1000000 THEN 1.0 ELSE 1000000.0 / sentences END AS rate,
       sentences * CASE WHEN sentences <= 1000000 THEN 1.0 ELSE 1000000.0 / sentences END AS expected
FROM (SELECT {_lang_sql()} AS lang, count(*)::BIGINT AS sentences FROM train_pairs GROUP BY 1)
"""

PARSE_IDS_SQL = """
WITH ids AS (
  SELECT did FROM train_pairs WHERE did IS NOT NULL
  UNION SELECT did FROM heldout_pairs WHERE did IS NOT NULL
), f AS (
  SELECT did, len(string_split(did, '-'))::INT AS parts,
         split_part(did, '-', 1) AS g, split_part(did, '-', 2) AS n, split_part(did, '-', 3) AS v,
         split_part(did, '-', 4) AS l1, split_part(did, '-', 5) AS l2
  FROM ids
)
SELECT did, parts, parts = 5 AS valid,
       CASE WHEN parts = 5 THEN g END AS group_name, CASE WHEN parts = 5 THEN n END AS name,
       CASE WHEN parts = 5 THEN v END AS version, CASE WHEN parts = 5 THEN l1 END AS lang1,
       CASE WHEN parts = 5 THEN l2 END AS lang2,
       CASE WHEN parts = 5 THEN (CASE WHEN starts_with(l1, 'eng') THEN l2 ELSE l1 END) END AS src_tag,
       CASE WHEN parts = 5 THEN (CASE WHEN starts_with(l1, 'eng') THEN l1 ELSE l2 END) END AS eng_tag,
       CASE WHEN parts = 5 THEN split_part(CASE WHEN starts_with(l1, 'eng') THEN l2 ELSE l1 END, '_', 1)
            ELSE 'ERROR' END AS src_lang
FROM f
"""

TERM_FREQUENCIES_SQL = f"""
SELECT term, freq, (row_number() OVER (ORDER BY freq DESC, term))::INT AS rank
FROM (
  SELECT term, count(*)::BIGINT AS freq
  FROM (SELECT unnest(regexp_extract_all(eng, '{TOKEN_SQL}')) AS term FROM train_pairs)
  GROUP BY term
)
"""


def language_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences and tokens per source language, with a TOTAL row first,
    written as one file and returned."""
    train = table(spark, data_dir, TRAIN)
    report = materialize(stats_report(train.select("did", "src", "eng")))
    write_stats(report, scratch_path(spark, "stats"))
    return report


def write_stats(report: DataFrame, path: str) -> None:
    """Write a statistics report as one tab-separated file with a header,
    unless that is done."""
    if not is_complete(report.sparkSession, path):
        named = report.withColumnsRenamed(dict(zip(("lang", "sentences", "src_toks", "eng_toks"), REPORT_HEADER)))
        write_single(named, path, REPORT_HEADER, ["rank"], header=REPORT_HEADER)


def sampling_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-language keep probabilities capping each language at an expected
    one million pairs."""
    return sampling_rates(language_counts(table(spark, data_dir, TRAIN).select("did")))


def downsample_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training pairs with each language capped at an expected million,
    written as text files and returned."""
    return run_downsample(table(spark, data_dir, TRAIN), scratch_path(spark, "sample"))


def run_downsample(pairs: DataFrame, out_dir: str, rates: DataFrame | None = None) -> DataFrame:
    """Write the language-capped sample under `out_dir`: ``pairs`` with ids,
    ``text`` as tab-separated part files, and ``aligned.src``, ``.eng`` and
    ``.did`` line by line. Finished outputs are kept. `rates` may come from a
    statistics file (`read_stats`). Returns the sample as stored."""
    out_dir = out_dir.rstrip("/")
    spark = pairs.sparkSession
    sample = write_stage(downsample(pairs.select("pair_id", "did", "src", "eng"), rates), f"{out_dir}/pairs")
    if not is_complete(spark, f"{out_dir}/text"):
        write_pairs(sample, f"{out_dir}/text")
    aligned = ("src", "eng", "did")
    if not all(is_complete(spark, f"{out_dir}/aligned.{c}") for c in aligned):
        write_stored_aligned(sample, f"{out_dir}/aligned", aligned)
    return sample


def parse_dataset_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct dataset id of both tables split into its fields, with
    source tag, English tag and source language."""
    ids = (table(spark, data_dir, TRAIN).select("did")
           .unionByName(table(spark, data_dir, HELDOUT).select("did"))
           .where(F.col("did").isNotNull()).distinct())
    f = parse_did(F.col("did"))
    tags = orient_langs(f["lang1"], f["lang2"])
    return ids.select(
        "did", F.size(F.split(F.col("did"), "-", -1)).cast("int").alias("parts"),
        is_valid_did(F.col("did")).alias("valid"),
        *[f[name].alias(name) for name in ID_FIELDS],
        F.when(f.isNotNull(), tags["src_tag"]).alias("src_tag"),
        F.when(f.isNotNull(), tags["eng_tag"]).alias("eng_tag"),
        source_lang(F.col("did")).alias("src_lang"))


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row with every preparation rule it breaks, on cleaned
    text; nothing is removed."""
    raw = table(spark, data_dir, TRAIN).select("pair_id", "did", "src", "eng",
                                                F.col("src").alias("_rs"), F.col("eng").alias("_re"))
    c = P.clean_pairs(raw)
    s, e = F.col("src"), F.col("eng")
    return c.select(
        "pair_id",
        R.is_empty(s, e).alias("is_empty"), R.is_copy(s, e).alias("is_copy"),
        R.too_long(s, e).alias("too_long"), R.bad_ratio(s, e).alias("bad_ratio"),
        R.has_link(s, e).alias("has_link"), R.non_latin(e).alias("non_latin"),
        R.is_bare_url(s, e).alias("bare_url"), R.bad_did(F.col("did")).alias("bad_did"),
        R.has_null_marker([F.col("_rs"), F.col("_re")]).alias("null_marker"))


def _flagged(train: DataFrame, heldout: DataFrame) -> DataFrame:
    """Cleaned training rows with lang and the first cleaned-text rule or
    held-out match that rejects them (null when none does)."""
    cleaned = P.clean_pairs(train.select("pair_id", "did", "src", "eng"))
    digests, n = count_small(P.heldout_digests(P.clean_pairs(heldout.select("src", "eng"))))
    hs = maybe_broadcast(digests.withColumn("_hit", F.lit(True)), n)
    reason = R.first_rule(R.clean_text_rules(F.col("src"), F.col("eng")))
    out = (cleaned.withColumn("reason", reason)
           .withColumn("_ds", fingerprint(F.col("src"))).withColumn("_de", fingerprint(F.col("eng")))
           .join(hs.select(F.col("digest").alias("_ds"), F.col("_hit").alias("_hs")), "_ds", "left")
           .join(hs.select(F.col("digest").alias("_de"), F.col("_hit").alias("_he")), "_de", "left"))
    heldout_hit = F.coalesce(F.col("_hs"), F.lit(False)) | F.coalesce(F.col("_he"), F.lit(False))
    return out.select("pair_id", "did", "src", "eng", source_lang(F.col("did")).alias("lang"),
                      F.coalesce(F.col("reason"), F.when(heldout_hit, F.lit("heldout"))).alias("reason"))


def filter_rejection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source language and the first preparation rule that rejects
    them ('duplicate' for non-surviving copies, 'kept' for survivors).

    The flagged table is materialized once: the rule counts and the
    deduplication both read it.
    """
    flagged = materialize(_flagged(table(spark, data_dir, TRAIN), table(spark, data_dir, HELDOUT)))
    rejected = flagged.where(F.col("reason").isNotNull()).groupBy("lang", "reason").agg(
        F.count(F.lit(1)).alias("rows"))
    passing = flagged.where(F.col("reason").isNull())
    pass_counts = passing.groupBy("lang").agg(F.count(F.lit(1)).alias("_all"))
    kept = P.dedupe_pairs(passing.select("pair_id", "did", "src", "eng"), dids=flagged).select(
        source_lang(F.col("did")).alias("lang")).groupBy("lang").agg(F.count(F.lit(1)).alias("_kept"))
    both = pass_counts.join(kept, "lang", "left").fillna(0, ["_kept"])
    kept_rows = both.select("lang", F.lit("kept").alias("reason"), F.col("_kept").alias("rows"))
    dup_rows = both.select("lang", F.lit("duplicate").alias("reason"),
                           (F.col("_all") - F.col("_kept")).alias("rows"))
    return (rejected.unionByName(kept_rows).unionByName(dup_rows).where(F.col("rows") > 0)
            .select("lang", "reason", F.col("rows").cast("long")))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training dataset: rows, rows with a missing side, distinct raw
    pairs, and rows surviving the untokenized preparation (counted for the
    surviving row's dataset)."""
    train = table(spark, data_dir, TRAIN)
    raw = train.groupBy("did").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(R.is_empty(F.col("src"), F.col("eng"))).alias("empty_sides"),
        F.count_distinct(F.struct("src", "eng")).alias("distinct_pairs"))
    kept = (P.prepare_untokenized(train, table(spark, data_dir, HELDOUT))
            .groupBy("did").agg(F.count(F.lit(1)).alias("kept")))
    return (raw.join(kept, raw["did"].eqNullSafe(kept["did"]), "left")
            .select(raw["did"], F.col("rows").cast("long"), F.col("empty_sides").cast("long"),
                    F.col("distinct_pairs").cast("long"), F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept")))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out dataset: its distinct non-empty cleaned sentences, how
    many occur as a cleaned training side, and how many training rows hold
    one of them.

    Only digests travel: the held-out (did, digest) table is small and
    broadcast when its count allows; the training side is reduced to
    (pair_id, digest) before any join.
    """
    held = P.clean_pairs(table(spark, data_dir, HELDOUT).select(
        F.coalesce(F.col("did"), F.lit("")).alias("did"), "src", "eng"))
    hs = (held.select("did", F.explode(F.array("src", "eng")).alias("s")).where(F.col("s") != "")
          .select("did", fingerprint(F.col("s")).alias("digest")).distinct())
    hs, n = count_small(hs)
    sentences = hs.groupBy("did").agg(F.count(F.lit(1)).alias("sentences"))
    train = P.clean_pairs(table(spark, data_dir, TRAIN).select("pair_id", "src", "eng"))
    td = (train.select("pair_id", F.explode(F.array(fingerprint(F.col("src")),
                                                    fingerprint(F.col("eng")))).alias("digest")))
    hit = td.join(maybe_broadcast(hs, n), "digest")
    per = hit.groupBy("did").agg(F.count_distinct("digest").alias("leaked"),
                                 F.count_distinct("pair_id").alias("train_rows"))
    dids = held.select("did").distinct()
    return (dids.join(sentences, "did", "left").join(per, "did", "left")
            .select("did", F.coalesce("sentences", F.lit(0)).cast("long").alias("sentences"),
                    F.coalesce("leaked", F.lit(0)).cast("long").alias("leaked"),
                    F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows")))


def cross_dataset_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned pairs occurring in at least two training datasets, with the
    number of datasets, rows and the sorted dataset ids.

    The id set per pair is bounded by the number of datasets, and partial
    aggregation builds it map-side.
    """
    c = P.clean_pairs(table(spark, data_dir, TRAIN).select("did", "src", "eng"))
    g = (c.where(~R.is_empty(F.col("src"), F.col("eng"))).groupBy("src", "eng")
         .agg(F.count(F.lit(1)).alias("n_rows"), F.collect_set("did").alias("_dids")))
    return (g.where(F.size("_dids") >= 2)
            .select("src", "eng", F.size("_dids").cast("long").alias("n_dids"),
                    F.col("n_rows").cast("long"), F.array_sort("_dids").alias("dids")))


def term_frequencies(spark: SparkSession, data_dir: str, side: str = "eng") -> DataFrame:
    """Case-sensitive whitespace-token counts of one side, as given, ranked by
    frequency (ties by term). The distinct terms grow with the corpus, so the
    rank comes from a range-partitioned numbering, not a one-task window."""
    toks = table(spark, data_dir, TRAIN).select(F.explode(split_tokens(F.col(side))).alias("term"))
    g = toks.groupBy("term").agg(F.count(F.lit(1)).alias("freq"))
    ranked = number_rows(g, [F.desc("freq"), F.asc("term")], "_i")
    return ranked.select("term", "freq", (F.col("_i") + 1).cast("int").alias("rank"))


def approx_distinct_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source language: exact rows and HyperLogLog++ estimates of the
    distinct source and English sentences (relative error about 1%)."""
    t = table(spark, data_dir, TRAIN)
    return t.groupBy(source_lang(F.col("did")).alias("lang")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("src", 0.01).alias("src_distinct"),
        F.approx_count_distinct("eng", 0.01).alias("eng_distinct"))


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent English tokens with approximate counts.

    One pass fills a sketch in each task, and only sketches are shuffled. A
    sketch that tracks 200,000 tokens errs by less than 0.01% of all of them.
    """
    toks = table(spark, data_dir, TRAIN).select(F.explode(split_tokens(F.col("eng"))).alias("term"))
    top = toks.agg(F.expr(f"approx_top_k(term, {int(k)}, 200000)").alias("top")).select(F.inline("top"))
    w = Window.orderBy(F.desc("count"), F.asc("item"))
    return top.select(F.col("item").alias("term"), F.col("count").alias("est_freq"), F.row_number().over(w).cast("int").alias("rank"))


def sentence_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sentence length (code
    points, as stored) per source language and side (Greenwald-Khanna
    sketches with 0.1% rank error)."""
    t = table(spark, data_dir, TRAIN).select(source_lang(F.col("did")).alias("lang"), "src", "eng")
    sides = t.select("lang", F.explode(F.array(
        F.struct(F.lit("src").alias("side"), F.length("src").alias("len")),
        F.struct(F.lit("eng").alias("side"), F.length("eng").alias("len")))).alias("x"))
    sides = sides.select("lang", "x.side", "x.len").where(F.col("len").isNotNull())
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], 1000)
    g = sides.groupBy("lang", "side").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("lang", "side", F.col("n").cast("long"), F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def learn_word_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source word's most probable English translation, learned from the
    training pairs: a dictionary for checking datasets in any language."""
    return word_translations(table(spark, data_dir, TRAIN).select("did", "src", "eng"))
