"""Exact deduplication of documents.

Documents are grouped by the 128-bit MD5 digest of their text, and within a
digest by the text itself, so two texts that only share a digest never count
as copies. The grouping combines copies before the shuffle: a text that makes
up a third of the corpus reaches the final group as one row per input task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character unchanged; null becomes ''."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, UPPER.lower())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per document: its id, the id that stays of its group of equal
    texts, the group's size, whether it is the one that stays, and the
    SHA-256 of the normalised text.

    `keep` is "smallest" or "largest": which id of a group stays.

    Null and empty texts are equal to each other. Rows that repeat an id and
    its text stay or go together. A null id stays only if its whole group has
    no other id. Other columns of `docs` are ignored; an empty table gives an
    empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    rows = docs.select(F.col(id_col).alias("doc_id"), fold_ascii(F.col(text_col)).alias("body"))
    # coalesce() tells Spark that the digests are never null; it would hash each text again to filter them.
    digest = F.coalesce(F.unhex(F.md5("body")), F.lit(b"")).alias("digest")
    sha = F.coalesce(F.sha2("body", 256), F.lit("")).alias("text_sha256")
    groups = (rows.groupBy(digest, "body")
              .agg(best("doc_id").alias("group_keep"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1")
              .select("digest", sha, "group_keep", "copies"))
    # SHA-256 tells texts of one digest apart here, so the texts need not travel again.
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("group_keep"))
    return (rows.select("doc_id", digest, sha)
            .join(groups, ["digest", "text_sha256"], "left")
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))


EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY body)
"""
