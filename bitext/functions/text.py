"""Text normalization and whitespace tokens as Spark Columns.

Whitespace follows Python's ``str.split()``: Unicode White_Space plus the four
separator controls U+001C-U+001F, 29 code points in all. Java's ``(?U)\\s``
covers 25 of them, so the class adds the other four explicitly.
"""

from __future__ import annotations

import html
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

# One run of white space: Unicode White_Space plus U+001C-U+001F.
WS = r"(?U)[\s\x{1c}-\x{1f}]+"
# One whitespace token: a maximal run of anything else.
NON_WS = r"(?U)[^\s\x{1c}-\x{1f}]+"


# White space other than the plain space, which most texts don't have.
ODD_WS = r"(?U)[\s\x{1c}-\x{1f}&&[^ ]]"


def squeeze_space(c: Column) -> Column:
    """Null becomes ''; each run of white space becomes one space; ends trimmed."""
    c = F.coalesce(c, F.lit(""))
    squeezed = F.when(c.contains("  ") | c.rlike(ODD_WS), F.regexp_replace(c, WS, " ")).otherwise(c)
    return F.btrim(squeezed, F.lit(" "))


def _decode_fold(text: str) -> str:
    # Decoding only changes text holding '&'; NFKC only changes non-ASCII text.
    if "&" in text:
        text = html.unescape(text)
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return text


def _decode_fold_series(s: pd.Series) -> pd.Series:
    return s.map(_decode_fold, na_action="ignore")


@pandas_udf(StringType())
def _decode_fold_udf(s: pd.Series) -> pd.Series:
    return _decode_fold_series(s)


@pandas_udf(StructType([StructField("src", StringType()), StructField("eng", StringType())]))
def _decode_fold_pair_udf(src: pd.Series, eng: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"src": _decode_fold_series(src), "eng": _decode_fold_series(eng)})


# Marked nondeterministic so the optimizer never copies the call into a later
# filter; each row is then decoded exactly once. The function itself is pure.
_decode_fold_udf = _decode_fold_udf.asNondeterministic()
_decode_fold_pair_udf = _decode_fold_pair_udf.asNondeterministic()


def unescape_and_fold(c: Column) -> Column:
    """HTML5 character references decoded once, then NFKC (one Arrow batch UDF)."""
    return _decode_fold_udf(c)


def clean_text(c: Column) -> Column:
    """Full cleaning of one side: squeeze white space, decode entities, NFKC.

    Not idempotent: decoding '&#9;' brings back a tab that stays.
    """
    return _decode_fold_udf(squeeze_space(c))


def clean_pair(src: Column, eng: Column) -> Column:
    """Both sides cleaned in one UDF call; returns struct<src, eng>."""
    return _decode_fold_pair_udf(squeeze_space(src), squeeze_space(eng))


def fingerprint(c: Column) -> Column:
    """MD5 of the UTF-8 text as 16 bytes: a compact join key for sentences."""
    return F.unhex(F.md5(c))


def fingerprint_hex(c: Column) -> Column:
    """MD5 of the UTF-8 text as 32 lowercase hex characters."""
    return F.md5(c)


def split_tokens(c: Column) -> Column:
    """Whitespace tokens of a side; null or blank text has none."""
    c = F.coalesce(c, F.lit(""))
    # Splitting at a single character needs no regular expression.
    return F.array_remove(F.when(c.rlike(ODD_WS), F.split(c, WS)).otherwise(F.split(c, " ")), "")


def token_count(c: Column) -> Column:
    """Number of whitespace tokens, computed without building the array."""
    return F.coalesce(F.regexp_count(c, F.lit(NON_WS)), F.lit(0)).cast("long")


def strip_ws(c: Column) -> Column:
    """Null becomes ''; leading and trailing white space removed, inner kept."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"^" + WS + r"|" + WS + r"$", "")


def flatten_for_tsv(c: Column) -> Column:
    """Null becomes ''; every tab, CR and LF becomes one space, so a value
    never breaks a tab-separated line."""
    return F.translate(F.coalesce(c.cast("string"), F.lit("")), "\t\r\n", "   ")
