"""Text jobs: punctuation normalization, tokenization, and the tab-separated
and line-aligned file formats of pair tables.

The export jobs write their files into a new folder under the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from bitext.functions.tokenize import normalize_columns
from bitext.operators import prepare as P
from bitext.operators.common import scratch_path
from bitext.plans.tables import TRAIN, table
from bitext.sources.files import PAIR_COLUMNS, read_aligned, tsv_line, write_aligned, write_pairs

ALIGNED_COLUMNS = ("did", "src", "eng")

# The written lines in SQL: nulls as '', tab, CR and LF as spaces, tab-joined.
_FLAT = "translate(coalesce({c}, ''), chr(9) || chr(13) || chr(10), '   ')"
EXPORT_PAIRS_SQL = ("SELECT pair_id, concat_ws(chr(9), " + ", ".join(_FLAT.format(c=c) for c in PAIR_COLUMNS)
                    + ") AS line FROM train_pairs")


def tokenize_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned training pairs with both sides tokenized (src_tok, eng_tok)."""
    cleaned = P.clean_pairs(table(spark, data_dir, TRAIN).select("pair_id", "did", "src", "eng"))
    return P.tokenize_pairs(cleaned)


def normalize_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides of every training pair with punctuation normalized."""
    train = table(spark, data_dir, TRAIN).select("pair_id", "src", "eng")
    return normalize_columns(train, {"src": "src_norm", "eng": "eng_norm"})


def export_pairs(df: DataFrame, path: str) -> DataFrame:
    """Write (did, src, eng) as headerless tab-separated part files at
    `path` and return (pair_id, line) for the written lines."""
    write_pairs(df, path, PAIR_COLUMNS)
    return df.select("pair_id", tsv_line(PAIR_COLUMNS).alias("line"))


def export_pairs_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training pairs written as tab-separated lines, returned as (pair_id, line)."""
    return export_pairs(table(spark, data_dir, TRAIN), scratch_path(spark, "pairs-tsv"))


def export_aligned(df: DataFrame, prefix: str) -> DataFrame:
    """Write did, src and eng as line-aligned outputs in pair_id order and
    read them back as (line_no, did, src, eng)."""
    write_aligned(df, prefix, ALIGNED_COLUMNS, order_by="pair_id")
    back = read_aligned(df.sparkSession, prefix, ALIGNED_COLUMNS)
    return back.select("line_no", *ALIGNED_COLUMNS)


def export_aligned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training pairs written as three line-aligned files, read back by line."""
    train = table(spark, data_dir, TRAIN).select("pair_id", *ALIGNED_COLUMNS)
    return export_aligned(train, scratch_path(spark, "aligned") + "/pairs")
