"""Ingest jobs over the lines of downloaded line-aligned files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bitext.operators.common import scratch_path
from bitext.operators.ingest import align_lines, check_alignment, discover_datasets
from bitext.plans.tables import ALIGNED, table
from bitext.sources.files import is_complete, list_files, write_pairs, write_stage

# Ingest in SQL: dataset files, their sides, line counts per dataset, and the
# pairs of datasets whose two files agree.
_SIDES_SQL = r"""
WITH named AS (
  SELECT file_path, line_no, text, regexp_extract(file_path, '([^/]*)$', 1) AS fname FROM aligned_lines
), files AS (
  SELECT *, regexp_extract(fname, '^(.*)\.[^.]*$', 1) AS did, regexp_extract(fname, '\.([^.]*)$', 1) AS ext
  FROM named WHERE len(string_split(fname, '-')) = 5 AND contains(fname, '.')
), tagged AS (
  SELECT *, CASE WHEN starts_with(split_part(did, '-', 4), 'eng') THEN split_part(did, '-', 5)
                 ELSE split_part(did, '-', 4) END AS src_tag,
            CASE WHEN starts_with(split_part(did, '-', 4), 'eng') THEN split_part(did, '-', 4)
                 ELSE split_part(did, '-', 5) END AS eng_tag
  FROM files
), sides AS (
  SELECT did, line_no, text, 'src' AS side FROM tagged WHERE ext = src_tag
  UNION ALL SELECT did, line_no, text, 'eng' AS side FROM tagged WHERE ext = eng_tag
), counts AS (
  SELECT k.did, coalesce(sum(CASE WHEN s.side = 'src' THEN 1 ELSE 0 END), 0)::BIGINT AS src_lines,
         coalesce(sum(CASE WHEN s.side = 'eng' THEN 1 ELSE 0 END), 0)::BIGINT AS eng_lines
  FROM (SELECT DISTINCT did FROM files) k LEFT JOIN sides s ON s.did = k.did
  GROUP BY k.did
)
"""
ALIGNMENT_ERRORS_SQL = _SIDES_SQL + "SELECT did, src_lines, eng_lines FROM counts WHERE src_lines <> eng_lines"
INGEST_SQL = _SIDES_SQL + """
SELECT s.did, s.line_no, s.text AS src, e.text AS eng
FROM sides s JOIN sides e ON s.did = e.did AND s.line_no = e.line_no AND s.side = 'src' AND e.side = 'eng'
JOIN counts c ON c.did = s.did
WHERE c.src_lines = c.eng_lines AND c.src_lines > 0
"""


def ingest_aligned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training pair per line of every dataset whose two files agree,
    written as text with the table of errors, and returned."""
    return run_ingest(table(spark, data_dir, ALIGNED).select("file_path", "line_no", "text"), scratch_path(spark, "ingested"))


def run_ingest(lines: DataFrame, out_dir: str) -> DataFrame:
    """Pair the lines of aligned files under `out_dir`: ``pairs`` (did, line_no,
    src, eng), ``text`` (did, src, eng) as tab-separated part files, and
    ``errors``, the datasets whose files disagree, with their line counts.
    Finished outputs are kept. Returns the pairs as stored."""
    spark, out_dir = lines.sparkSession, out_dir.rstrip("/")
    if not is_complete(spark, f"{out_dir}/errors"):
        write_stage(check_alignment(lines), f"{out_dir}/errors")
    done = is_complete(spark, f"{out_dir}/pairs")
    pairs = spark.read.parquet(f"{out_dir}/pairs") if done else write_stage(align_lines(lines), f"{out_dir}/pairs")
    if not is_complete(spark, f"{out_dir}/text"):
        write_pairs(pairs, f"{out_dir}/text")
    return pairs


def folder_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """The datasets of a download folder with both files and their sizes, to
    see what is missing or empty before anything is read."""
    return discover_datasets(list_files(spark, folder))


def alignment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets whose source and English files differ in lines or lack a side."""
    return check_alignment(table(spark, data_dir, ALIGNED).select("file_path", "line_no", "text"))
