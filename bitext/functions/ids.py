"""Dataset ids: ``group-name-version-lang1-lang2`` with English on either side.

A language tag is an ISO 639-3 code with an optional ``_suffix`` (``eng_AU``).
Any id that is null or does not split into exactly five '-' parts is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_FIELDS = ("group_name", "name", "version", "lang1", "lang2")
ERROR_LANG = "ERROR"


def did_parts(did: Column) -> Column:
    """The '-'-separated fields of an id (null for a null id)."""
    return F.split(did, "-", -1)


def is_valid_did(did: Column) -> Column:
    """True when the id has exactly five parts; never null."""
    return F.coalesce(F.size(did_parts(did)) == 5, F.lit(False))


def parse_did(did: Column) -> Column:
    """struct of the five fields, or null when the id is malformed."""
    parts = did_parts(did)
    fields = [F.get(parts, i).alias(name) for i, name in enumerate(ID_FIELDS)]
    return F.when(is_valid_did(did), F.struct(*fields))


def orient_langs(lang1: Column, lang2: Column) -> Column:
    """struct(src_tag, eng_tag): when lang1 starts with 'eng' the source is
    lang2; otherwise the source is lang1 and lang2 is taken as English."""
    eng_first = lang1.startswith("eng")
    return F.struct(
        F.when(eng_first, lang2).otherwise(lang1).alias("src_tag"),
        F.when(eng_first, lang1).otherwise(lang2).alias("eng_tag"),
    )


def source_lang(did: Column) -> Column:
    """Source language without its suffix; 'ERROR' for a bad or null id.

    An English-English id gives 'eng'.
    """
    parts = did_parts(did)
    l1, l2 = F.get(parts, 3), F.get(parts, 4)
    tag = F.when(l1.startswith("eng"), l2).otherwise(l1)
    return F.when(is_valid_did(did), F.substring_index(tag, "_", 1)).otherwise(F.lit(ERROR_LANG))
