"""Preparation jobs over a folder of corpus tables.

Each function takes (spark, data_dir) and returns the job's result as a
DataFrame; the ``run_*`` functions also write the outputs with completion
markers, so a rerun reuses finished stages and redoes half-written ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.functions import rules as R
from bitext.functions.text import fingerprint_hex
from bitext.operators import prepare as P
from bitext.operators.common import scratch_path
from bitext.operators.ingest import align_lines, check_alignment, count_file_lines
from bitext.operators.stats import stats_report
from bitext.plans.tables import HELDOUT, TRAIN, table
from bitext.sources.files import HELDOUT_COLUMNS, is_complete, read_lines, write_pairs, write_stage


def _inputs(spark: SparkSession, data_dir: str):
    return table(spark, data_dir, TRAIN), table(spark, data_dir, HELDOUT)


def prepare_train_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: clean, filter, remove held-out sentences, deduplicate,
    tokenize and validate the training pairs. Prepares the held-out pairs too,
    and writes both as text."""
    train, heldout = _inputs(spark, data_dir)
    return run_prepare(train, heldout, scratch_path(spark, "prepared"))


def run_prepare(train: DataFrame, heldout: DataFrame, out_dir: str) -> DataFrame:
    """Prepare both tables under `out_dir`: ``train/pairs`` with all columns and
    ``train/text`` (did, src_tok, eng_tok) as tab-separated part files, and the
    held-out rows as `run_prepare_heldout` does under ``heldout``, whose cleaned
    sides are then removed from the training pairs. Finished outputs are kept.
    Returns the training pairs as stored."""
    out_dir = out_dir.rstrip("/")
    cleaned = run_prepare_heldout(heldout, f"{out_dir}/heldout")
    return _store_pairs(lambda: P.prepare_train(train, cleaned, clean_heldout=False), f"{out_dir}/train",
                        ("did", "src_tok", "eng_tok"))


def run_prepare_heldout(heldout: DataFrame, out_dir: str) -> DataFrame:
    """Write every held-out pair, cleaned and tokenized, under `out_dir`:
    ``pairs`` with its id, and ``text`` with the five text columns as
    tab-separated part files. Finished outputs are kept. Returns the pairs as
    stored."""
    return _store_pairs(lambda: P.prepare_heldout(heldout), out_dir.rstrip("/"), HELDOUT_COLUMNS)


def _store_pairs(prepare: Callable[[], DataFrame], out_dir: str, text_columns: Sequence[str]) -> DataFrame:
    """Store what `prepare` returns as ``pairs`` and ``text`` unless that is done."""
    spark = SparkSession.active()
    done = is_complete(spark, f"{out_dir}/pairs")
    pairs = spark.read.parquet(f"{out_dir}/pairs") if done else write_stage(prepare(), f"{out_dir}/pairs")
    if not is_complete(spark, f"{out_dir}/text"):
        write_pairs(pairs, f"{out_dir}/text", text_columns)
    return pairs


def prepare_train_untokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, filter, remove held-out sentences and deduplicate, without
    tokenizing."""
    train, heldout = _inputs(spark, data_dir)
    return P.prepare_untokenized(train, heldout)


def prepare_train_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older three-pass preparation (bare-link rule, 512 tokens on both
    sides, final link-residue pass), written as text and returned."""
    train, heldout = _inputs(spark, data_dir)
    return run_prepare_legacy(train, heldout, scratch_path(spark, "legacy"))


def run_prepare_legacy(train: DataFrame, heldout: DataFrame, out_dir: str) -> DataFrame:
    """Write the older preparation under `out_dir`: ``pairs`` with all columns
    and ``text`` (did, src_tok, eng_tok) as tab-separated part files. Finished
    outputs are kept. Returns the pairs as stored."""
    return _store_pairs(lambda: P.prepare_train_legacy(train, heldout), out_dir.rstrip("/"), ("did", "src_tok", "eng_tok"))


def prepare_heldout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out pair cleaned and tokenized, nothing dropped; written as
    text and returned."""
    return run_prepare_heldout(table(spark, data_dir, HELDOUT), scratch_path(spark, "heldout"))


def prepared_language_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and tokens per source language after cleaning, filtering,
    held-out removal and deduplication, with a TOTAL row first."""
    return stats_report(prepare_train_untokenized(spark, data_dir))


def clean_text_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides of every training pair cleaned; one row per input row."""
    return P.clean_pairs(table(spark, data_dir, TRAIN).select("pair_id", "did", "src", "eng"))


def dedupe_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct cleaned pair with the smallest (did, pair_id) and
    the number of input rows in its group."""
    cleaned = clean_text_pairs(spark, data_dir)
    return P.dedupe_pairs(cleaned, with_copies=True, dids=table(spark, data_dir, TRAIN)).select(
        "src", "eng", "pair_id", "did", "copies")


def heldout_sentence_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 (hex) of every distinct cleaned held-out sentence, both sides."""
    cleaned = P.clean_pairs(table(spark, data_dir, HELDOUT).select("src", "eng"))
    return P.heldout_sentences(cleaned).select(fingerprint_hex(F.col("sentence")).alias("digest"),
                                               "sentence")


def decontaminate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned training rows with no side equal to a cleaned held-out
    sentence; no other rule applies and repeats stay."""
    train, heldout = _inputs(spark, data_dir)
    cleaned = P.clean_pairs(train.select("pair_id", "did", "src", "eng"))
    digests = P.heldout_digests(P.clean_pairs(heldout.select("src", "eng")))
    return P.decontaminate(cleaned, digests)


def run_prepare_untokenized(train: DataFrame, heldout: DataFrame, out_dir: str) -> DataFrame:
    """The untokenized preparation as two stored stages, resumable.

    ``<out_dir>/filtered`` holds cleaned rows that pass the rules and the
    held-out removal; ``<out_dir>/deduped`` one row per cleaned pair. A
    stage with its completion marker is reused; a stage without one (a
    stopped write) is replaced from scratch, so a rerun after a stop gives
    the same table as an uninterrupted run.
    """
    out_dir = out_dir.rstrip("/")
    cleaned = P.clean_pairs(train.select("pair_id", "did", "src", "eng"))
    good = P.apply_rules(cleaned, R.clean_text_rules(F.col("src"), F.col("eng")))
    good = P.decontaminate(good, P.heldout_digests(P.clean_pairs(heldout.select("src", "eng"))))
    filtered = write_stage(good, f"{out_dir}/filtered")
    return write_stage(P.dedupe_stored(filtered), f"{out_dir}/deduped")


def run_prepare_folder(spark: SparkSession, folder: str, heldout: DataFrame, out_dir: str) -> DataFrame:
    """From a folder of line-aligned dataset files to the prepared corpus.

    Writes under `out_dir`: ``pairs`` (did, line_no, src, eng) of all datasets
    whose two files agree, ``errors`` with the line counts of the others, and
    ``prepared`` with one row per cleaned pair, which is returned. Finished
    stages are reused on a rerun.
    """
    out_dir = out_dir.rstrip("/")
    if not (is_complete(spark, f"{out_dir}/pairs") and is_complete(spark, f"{out_dir}/errors")):
        lines = read_lines(spark, folder)
        files = count_file_lines(lines)
        write_stage(check_alignment(lines, files), f"{out_dir}/errors")
        write_stage(align_lines(lines, files), f"{out_dir}/pairs")
    pairs = spark.read.parquet(f"{out_dir}/pairs").withColumnRenamed("line_no", "pair_id")
    prepared = P.prepare_untokenized(pairs, heldout).withColumnRenamed("pair_id", "line_no")
    return write_stage(prepared.select("did", "line_no", "src", "eng"), f"{out_dir}/prepared")
