"""Corpus-level translation metrics over a (hyp, ref) table, by any keys.

* BLEU (Papineni et al. 2002): clipped 1- to 4-gram precisions of whitespace
  tokens, geometric mean times the brevity penalty, 0-100, no smoothing.
* chrF (Popovic 2015): character 1- to 6-grams with white space removed;
  precision and recall averaged over orders, F-beta with beta = 2.
* Word-type F1 (macro and micro averaged over word types).

Sentence statistics are computed where the rows are: n-grams are numbered and
counted for a batch of rows at once, without exploding them into a shuffle. Only fixed-width per-row counts are summed per group, with map-side
partial aggregation, so a large group never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import ArrayType, LongType

from bitext.functions.text import WS, split_tokens
from bitext.operators.common import materialize, number_rows

BLEU_ORDER = 4
CHRF_ORDER = 6
CHRF_BETA = 2.0
BOOTSTRAP_SEED = 2004
# Rows of a test set that one task resamples at a time.
BOOTSTRAP_BLOCK = 4096


def clipped_matches(symbols: np.ndarray, lengths: np.ndarray, orders: int) -> pa.Array:
    """For each row the sums over distinct n-grams of min(count in hyp, count in
    ref), for n = 1 to `orders`.

    `symbols` holds the numbered words or characters of every hyp and then of
    every ref, `lengths` how many each of these texts has.
    """
    rows = len(lengths) // 2
    text = np.repeat(np.arange(2 * rows), lengths)
    ends, size = np.cumsum(lengths)[text], int(symbols.max(initial=0)) + 1
    at, matches = np.arange(len(symbols)), np.zeros((rows, orders), np.int64)
    # An n-gram is its row, then one more symbol at each order, numbered anew each time.
    gram = text % max(rows, 1)
    for n in range(1, orders + 1):
        whole = at + n <= ends[at]
        at, gram = at[whole], gram[whole]
        found, gram = np.unique(gram * size + symbols[at + n - 1], return_inverse=True)
        row, in_ref = np.zeros(len(found), np.int64), text[at] >= rows
        row[gram] = text[at] % max(rows, 1)
        both = np.minimum(*(np.bincount(gram[side], minlength=len(found)) for side in (in_ref, ~in_ref)))
        matches[:, n - 1] = np.bincount(row, weights=both, minlength=rows)
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * orders, pa.int32()), pa.array(matches.ravel()))


@F.arrow_udf(ArrayType(LongType()))
def word_matches(hyp: pa.Array, ref: pa.Array) -> pa.Array:
    """`clipped_matches` of two token arrays."""
    texts = pa.concat_arrays([hyp, ref])
    words = texts.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    return clipped_matches(words, pc.list_value_length(texts).to_numpy(), BLEU_ORDER)


@F.arrow_udf(ArrayType(LongType()))
def char_matches(hyp: pa.Array, ref: pa.Array) -> pa.Array:
    """`clipped_matches` of the code points of two strings."""
    texts = hyp.to_pylist() + ref.to_pylist()
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64)
    return clipped_matches(points, np.fromiter(map(len, texts), np.int64, len(texts)), CHRF_ORDER)


def type_counts(hyp_tokens: str, ref_tokens: str) -> str:
    """SQL: array of (term, hyp count, ref count) for the word types of one row."""
    tagged = (f"array_sort(concat(transform({hyp_tokens}, x -> named_struct('g', x, 'h', 1)), "
              f"transform({ref_tokens}, x -> named_struct('g', x, 'h', 0))))")
    item = "named_struct('term', acc.g, 'hc', acc.ch, 'rc', acc.cr)"
    empty = "CAST(array() AS ARRAY<STRUCT<term: STRING, hc: BIGINT, rc: BIGINT>>)"
    return (f"aggregate({tagged}, named_struct('out', {empty}, 'g', CAST(NULL AS STRING), 'ch', 0L, 'cr', 0L), "
            f"(acc, x) -> IF(acc.g = x.g, "
            f"named_struct('out', acc.out, 'g', acc.g, 'ch', acc.ch + x.h, 'cr', acc.cr + 1 - x.h), "
            f"named_struct('out', IF(acc.g IS NULL, acc.out, concat(acc.out, array({item}))), "
            f"'g', x.g, 'ch', CAST(x.h AS BIGINT), 'cr', CAST(1 - x.h AS BIGINT))), "
            f"acc -> IF(acc.g IS NULL, acc.out, concat(acc.out, array({item}))))")


def input_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The scored columns, null hyp or ref as ''."""
    return df.select(*keys, "pair_id", F.coalesce(F.col("hyp"), F.lit("")).alias("hyp"),
                     F.coalesce(F.col("ref"), F.lit("")).alias("ref"))


def distinct_stats(df: DataFrame, keys: Sequence[str], stats) -> DataFrame:
    """Per-row statistics of the distinct rows. The statistics are computed
    before the distinct's shuffle, where the input's partitions are, and ride
    along: they are functions of the row, so copies still count once."""
    return stats(input_rows(df, keys)).distinct()


def _computed_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns through a one-row generator, so that expressions reading
    them many times see one computed value instead of inlined copies."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def _with_tokens(df: DataFrame) -> DataFrame:
    return _computed_once(df, _ht=split_tokens(F.col("hyp")), _rt=split_tokens(F.col("ref")))


def sentence_bleu_stats(df: DataFrame) -> DataFrame:
    """Per-row BLEU statistics: m1..m4 clipped matches, h1..h4 hyp n-grams,
    hyp_len and ref_len."""
    t = _with_tokens(df).select("*", word_matches("_ht", "_rt").alias("_m"))
    cols = []
    for n in range(1, BLEU_ORDER + 1):
        cols.append(F.get("_m", F.lit(n - 1)).alias(f"m{n}"))
        cols.append(F.greatest(F.size("_ht") - (n - 1), F.lit(0)).cast("long").alias(f"h{n}"))
    return t.select("*", *cols, F.size("_ht").cast("long").alias("hyp_len"),
                    F.size("_rt").cast("long").alias("ref_len")).drop("_ht", "_rt", "_m")


def sentence_chrf_stats(df: DataFrame) -> DataFrame:
    """Per-row chrF statistics per order n: cm{n} matches, ch{n} hyp and cr{n}
    ref character n-grams, with white space removed."""
    t = _computed_once(df, _hc=F.regexp_replace(F.col("hyp"), WS, ""),
                       _rc=F.regexp_replace(F.col("ref"), WS, "")).select("*", char_matches("_hc", "_rc").alias("_m"))
    cols = []
    for n in range(1, CHRF_ORDER + 1):
        cols.append(F.get("_m", F.lit(n - 1)).alias(f"cm{n}"))
        cols.append(F.greatest(F.length("_hc") - (n - 1), F.lit(0)).cast("long").alias(f"ch{n}"))
        cols.append(F.greatest(F.length("_rc") - (n - 1), F.lit(0)).cast("long").alias(f"cr{n}"))
    return t.select("*", *cols).drop("_hc", "_rc", "_m")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def bleu_from_sums(m: list[Column], h: list[Column], c: Column, r: Column) -> tuple[Column, Column, list[Column]]:
    """(bleu, brevity penalty, [p_n]) from corpus sums."""
    p = [_ratio(m[i], h[i]) for i in range(BLEU_ORDER)]
    bp = F.when(c > r, F.lit(1.0)).when(c == 0, F.lit(0.0)).otherwise(
        F.exp(F.lit(1.0) - r.cast("double") / c.cast("double")))
    any_zero = F.lit(False)
    for pi in p:
        any_zero = any_zero | (pi == 0)
    mean_log = sum((F.log(F.when(pi > 0, pi)) for pi in p), F.lit(0.0)) / F.lit(float(BLEU_ORDER))
    bleu = F.when(any_zero, F.lit(0.0)).otherwise(F.lit(100.0) * bp * F.exp(mean_log))
    return bleu, bp, p


BLEU_SUMS = [f"{c}{n}" for c in "mh" for n in range(1, BLEU_ORDER + 1)] + ["hyp_len", "ref_len"]
CHRF_SUMS = [f"{c}{n}" for c in ("cm", "ch", "cr") for n in range(1, CHRF_ORDER + 1)]


def _sums(stats: DataFrame, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    return stats.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in names])


def bleu_sums(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows and summed BLEU statistics per group; sums of groups add up."""
    return _sums(distinct_stats(df, by, sentence_bleu_stats), by, BLEU_SUMS)


def bleu_columns(prefix: str = "") -> tuple[Column, Column, list[Column]]:
    """(bleu, brevity penalty, [p_n]) from the columns of `bleu_sums`."""
    def orders(c):
        return [F.col(f"{prefix}{c}{n}") for n in range(1, BLEU_ORDER + 1)]
    return bleu_from_sums(orders("m"), orders("h"), F.col(f"{prefix}hyp_len"), F.col(f"{prefix}ref_len"))


def chrf_columns(beta: float = CHRF_BETA) -> tuple[Column, Column, Column]:
    """(chrF, precision, recall), each 0-100, from summed chrF statistics."""
    def mean(den):
        return sum((_ratio(F.col(f"cm{n}"), F.col(f"{den}{n}")) for n in range(1, CHRF_ORDER + 1)),
                   F.lit(0.0)) / CHRF_ORDER
    prec, rec, b2 = mean("ch"), mean("cr"), beta * beta
    f = F.when((prec == 0) & (rec == 0), F.lit(0.0)).otherwise(
        F.lit(100.0 * (1 + b2)) * prec * rec / (F.lit(b2) * prec + rec))
    return f, F.lit(100.0) * prec, F.lit(100.0) * rec


def corpus_bleu(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Corpus BLEU per group: bleu, bleu_1..4 (100 p_n), bp, hyp_len, ref_len."""
    bleu, bp, p = bleu_columns()
    return bleu_sums(df, by).select(
        *by, bleu.alias("bleu"), *[(F.lit(100.0) * p[i]).alias(f"bleu_{i + 1}") for i in range(BLEU_ORDER)],
        bp.alias("bp"), "hyp_len", "ref_len")


def corpus_chrf(df: DataFrame, by: Sequence[str], beta: float = CHRF_BETA) -> DataFrame:
    """Corpus chrF per group: chrf2, chr_p and chr_r (0-100)."""
    f, prec, rec = chrf_columns(beta)
    return _sums(distinct_stats(df, by, sentence_chrf_stats), by, CHRF_SUMS).select(
        *by, f.alias("chrf2"), prec.alias("chr_p"), rec.alias("chr_r"))


def score_systems(df: DataFrame, by: Sequence[str] = ("system",)) -> DataFrame:
    """BLEU with its n-gram precisions and chrF2 per group, in one pass."""
    stats = distinct_stats(df, by, lambda rows: sentence_chrf_stats(sentence_bleu_stats(rows)))
    bleu, _, p = bleu_columns()
    return _sums(stats, by, BLEU_SUMS + CHRF_SUMS).select(
        *by, bleu.alias("bleu"), *[(F.lit(100.0) * p[i]).alias(f"bleu_{i + 1}") for i in range(BLEU_ORDER)],
        chrf_columns()[0].alias("chrf2"))


def _resampled_sums(block: pd.DataFrame, names: Sequence[str], resamples: int, seed: int) -> pd.DataFrame:
    """Sums of one block's statistics in every resample of its whole test set.

    How many draws fall on each block is drawn first, alike in every task;
    the block's draws are then spread over its own rows.
    """
    number, total = int(block["block"].iloc[0]), int(block["rows"].iloc[0])
    sizes = np.full(-(-total // BOOTSTRAP_BLOCK), BOOTSTRAP_BLOCK)
    sizes[-1] = total - BOOTSTRAP_BLOCK * (len(sizes) - 1)
    draws = np.random.default_rng([seed, 0]).multinomial(total, sizes / total, size=resamples)[:, number]
    times = np.random.default_rng([seed, 1, number]).multinomial(draws, np.full(len(block), 1 / len(block)))
    sums = times @ block.sort_values("pair_id")[list(names)].to_numpy(np.int64)
    out = pd.DataFrame(sums, columns=list(names))
    out.insert(0, "resample", np.arange(resamples))
    out.insert(0, "system_b", block["system_b"].iloc[0])
    out.insert(0, "system_a", block["system_a"].iloc[0])
    return out


def compare_systems(df: DataFrame, resamples: int = 1000, seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Paired bootstrap test (Koehn 2004) of each two systems on the sentences
    both translated: their BLEU there, and the share of resampled test sets
    in which each has the higher BLEU.

    Test sets are resampled in blocks of rows, so no task holds a whole one.
    """
    stats = materialize(distinct_stats(df, ["system"], sentence_bleu_stats).select("system", "pair_id", *BLEU_SUMS))
    a, b = (stats.select("pair_id", F.col("system").alias(f"system_{x}"),
                         *[F.col(c).alias(f"{x}_{c}") for c in BLEU_SUMS]) for x in "ab")
    names = [f"{x}_{c}" for x in "ab" for c in BLEU_SUMS]
    by = ["system_a", "system_b"]
    shared = number_rows(a.join(b, "pair_id").where(F.col("system_a") < F.col("system_b")), [*by, "pair_id"], "_i")
    exact = materialize(shared.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.min("_i").alias("_first"),
                                                *[F.sum(c).alias(c) for c in names]))
    blocks = shared.join(exact.select(*by, "rows", "_first"), by).withColumn(
        "block", F.floor((F.col("_i") - F.col("_first")) / BOOTSTRAP_BLOCK)).drop("_i", "_first")
    schema = "system_a string, system_b string, resample long, " + ", ".join(f"{c} long" for c in names)
    drawn = blocks.groupBy(*by, "block").applyInPandas(
        lambda block: _resampled_sums(block, names, resamples, seed), schema)
    bleu_a, bleu_b = bleu_columns("a_")[0], bleu_columns("b_")[0]
    wins = (drawn.groupBy(*by, "resample").agg(*[F.sum(c).alias(c) for c in names])
            .select(*by, bleu_a.alias("_a"), bleu_b.alias("_b")).groupBy(*by)
            .agg((F.count_if(F.col("_a") > F.col("_b")) / resamples).alias("a_wins"),
                 (F.count_if(F.col("_b") > F.col("_a")) / resamples).alias("b_wins")))
    return exact.select(*by, "rows", bleu_a.alias("bleu_a"), bleu_b.alias("bleu_b")).join(wins, by)


def per_type_f1(df: DataFrame, by: Sequence[str] = ("system",)) -> DataFrame:
    """Per group and word type: hyp_count, ref_count, matched (clipped per
    row), precision, recall (null on a zero divisor) and f1."""
    by = list(by)
    def counts(rows: DataFrame) -> DataFrame:
        t = _with_tokens(rows)
        return t.select(*by, "pair_id", "hyp", "ref", F.expr(type_counts("_ht", "_rt")).alias("_tc"))

    rows = distinct_stats(df, by, counts)
    per_row = rows.select(*by, F.explode("_tc").alias("t"))
    g = per_row.groupBy(*by, F.col("t.term").alias("term")).agg(
        F.sum("t.hc").alias("hyp_count"), F.sum("t.rc").alias("ref_count"),
        F.sum(F.least("t.hc", "t.rc")).alias("matched"))
    prec = F.when(F.col("hyp_count") > 0, F.col("matched") / F.col("hyp_count"))
    rec = F.when(F.col("ref_count") > 0, F.col("matched") / F.col("ref_count"))
    f1 = F.when(prec.isNull() | rec.isNull() | ((prec + rec) == 0), F.lit(0.0)).otherwise(
        2 * prec * rec / (prec + rec))
    return g.select(*by, "term", F.col("hyp_count").cast("long"), F.col("ref_count").cast("long"),
                    F.col("matched").cast("long"), prec.alias("precision"), rec.alias("recall"), f1.alias("f1"))


def type_f1(df: DataFrame, by: Sequence[str] = ("system",)) -> DataFrame:
    """Macro F1 (plain mean over types) and micro F1 (weighted by reference
    count plus one), both 0-100, and the number of types."""
    by = list(by)
    t = per_type_f1(df, by)
    w = (F.col("ref_count") + 1).cast("double")
    return t.groupBy(*by).agg(
        (F.lit(100.0) * F.avg("f1")).alias("macro_f1"),
        (F.lit(100.0) * F.sum(F.col("f1") * w) / F.sum(w)).alias("micro_f1"),
        F.count(F.lit(1)).alias("types"))


def rank_systems(bleu: DataFrame, within: str = "lang") -> DataFrame:
    """Rank systems by BLEU within each group, ties by system name. The
    window is partitioned by the group and holds one row per system."""
    w = Window.partitionBy(within).orderBy(F.desc("bleu"), F.asc("system"))
    return bleu.withColumn("rank", F.row_number().over(w).cast("int"))
