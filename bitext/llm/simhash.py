"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints are linked when they differ in few bits. Such pairs are found
by meeting in the middle: each fingerprint stands for all its variants within
half of the allowed distance, and two fingerprints are close exactly if they
share a variant.

A variant changes few bits, so one half of the 64 bits keeps at most one
change. Fingerprints are therefore shuffled by that half, and the other half
is varied after the shuffle, only where several fingerprints have met. That
moves 66 short rows per distinct fingerprint in place of about 2,000.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bitext.llm.components import connected_components
from bitext.operators.common import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER_ASCII = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
HALF = 0xFFFFFFFF
# BITS[v, b]: bit b of the byte v, lowest first.
BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
BYTE_PLACE = (np.arange(8) * 256).astype(np.int64)


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of one text: bit b is set if it is set in over
    half of the shingles' XXH64 hashes. Without words it is 0."""
    words = WORD.findall((text or "").translate(LOWER_ASCII))
    if not words:
        return 0
    shingles = list(map(" ".join, zip(*(words[i:] for i in range(shingle_words))))) or [" ".join(words)]
    n = len(shingles)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.uint64, n)
    places = hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8) + BYTE_PLACE
    seen = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    ones = (seen @ BITS).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """Columns doc_id and bits (the fingerprint as a signed long) for every row of `docs`."""

    @F.pandas_udf("long")
    def bits(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = np.fromiter((simhash(t, shingle_words) for t in batch), np.uint64, len(batch))
            yield pd.Series(found.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), bits(F.col(text_col).cast("string")).alias("bits"))


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links a, b between the distinct values of the column `bits`, such that
    two values are connected, directly or over others, exactly if a chain of
    values at most `max_bits` apart joins them. Every link is itself such a pair.

    Values that share a variant all lie within reach of one that is at most
    half the distance away from it, so that one is linked to the rest; their
    number is at most 2,081, all values within two bits of the variant.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3: the number of variants grows with its half as exponent")
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [1 << i for i in range(32)]
    one = F.array(*[F.lit(x).cast("long") for x in flips])
    two = F.array(*[F.lit(x | y).cast("long") for x in flips for y in flips if x < y])
    zero = F.array(F.lit(0).cast("long"))
    high, low = F.shiftrightunsigned("bits", 32), F.col("bits").bitwiseAND(F.lit(HALF))
    halves = F.array(*[F.struct(F.lit(side).alias("side"), a.alias("kept"), b.alias("open"))
                       for side, a, b in ((0, high, low), (1, low, high))])
    met = (prints.select("bits").distinct()
           .select("bits", F.explode(halves).alias("h"))
           .select("bits", "h.side", "h.kept", "h.open", F.explode(F.concat(zero, one) if near else zero).alias("flip"))
           .select("bits", "side", F.col("kept").bitwiseXOR(F.col("flip")).alias("kept"), "open",
                   (F.col("flip") != 0).cast("int").alias("moved")))
    place = Window.partitionBy("side", "kept")
    met = (met.withColumn("all", F.count(F.lit(1)).over(place)).withColumn("moved_all", F.sum("moved").over(place))
           .where("all > 1 and moved_all < all"))
    masks = F.when(F.col("moved") == 1, zero).otherwise(F.concat(*[zero, one, two][:far + 1]))
    varied = (met.select("bits", "side", "kept", "open", "moved", F.explode(masks).alias("flip"))
              .select("bits", "side", "kept", F.col("open").bitwiseXOR(F.col("flip")).alias("variant"),
                      (F.col("moved") + F.bit_count("flip")).alias("flips")))
    hub = F.min(F.when(F.col("flips") <= near, F.col("bits"))).over(Window.partitionBy("side", "kept", "variant"))
    return (varied.select("bits", hub.alias("hub"))
            .where("bits <> hub")
            .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("hub"))) <= max_bits)
            .select(F.col("bits").alias("a"), F.col("hub").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id that a chain of links reaches.

    Null and empty texts have the fingerprint 0 and are linked like others.
    Rows with a null id get a fingerprint and a component too, whose id is
    null if no row of it has one. Repeated rows stay. Other columns are
    ignored; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_pairs(prints, max_bits)).withColumnRenamed("node", "bits")
    joined = materialize(distinct.join(roots, "bits").select("bits", "root", "first_id"))
    classes = joined.join(joined.groupBy("root").agg(F.min("first_id").alias("class_id")), "root") \
        .select("bits", "class_id")
    by_print = (distinct.join(classes, "bits", "left")
                .select("bits", F.coalesce("class_id", "first_id").alias("component_id")))
    return (prints.join(by_print, "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))
