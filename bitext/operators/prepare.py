"""Preparation of training and held-out pairs.

The training chain is: clean both sides -> drop rows by the cleaned-text rules
-> drop rows holding a held-out sentence -> keep one row per cleaned pair ->
tokenize -> drop rows by the tokenized-text rules. Held-out sentences are
removed and duplicates merged *before* tokenization, so texts that only become
equal after tokenizing both survive.

Everything is one Catalyst plan. Python runs once per side, in one Arrow
batch UDF that decodes HTML entities and applies NFKC; the rest is native.
Shuffles: one for deduplication. Held-out removal shuffles only rows that are
likely to go, and only when the held-out set is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitext.functions import rules as R
from bitext.functions.text import clean_pair, fingerprint
from bitext.functions.tokenize import tokenize_columns
from bitext.operators.common import MAX_BROADCAST_ROWS, count_small, maybe_broadcast, number_rows
from bitext.operators.membership import drop_listed

RuleList = Sequence[tuple[str, Column]]


def clean_pairs(df: DataFrame, src: str = "src", eng: str = "eng") -> DataFrame:
    """Clean both sides: null -> '', white space squeezed and trimmed, HTML
    entities decoded once, NFKC. Other columns pass through unchanged."""
    others = [c for c in df.columns if c not in (src, eng)]
    both = df.select(*others, clean_pair(F.col(src), F.col(eng)).alias("_clean"))
    return both.select(*others, F.col("_clean.src").alias(src), F.col("_clean.eng").alias(eng)).select(
        *df.columns)


def heldout_sentences(heldout_clean: DataFrame) -> DataFrame:
    """Distinct cleaned held-out sentences from both sides ('' included)."""
    return heldout_clean.select(F.explode(F.array("src", "eng")).alias("sentence")).distinct()


def heldout_digests(heldout_clean: DataFrame) -> DataFrame:
    """The exclusion set: distinct 16-byte MD5 digests of both cleaned sides."""
    return (heldout_clean.select(F.explode(F.array(fingerprint(F.col("src")),
                                                   fingerprint(F.col("eng")))).alias("digest"))
            .distinct())


def decontaminate(df: DataFrame, digests: DataFrame,
                  max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Drop rows whose cleaned src or eng equals any held-out sentence.

    Exact whole-sentence matching on 16-byte digests, as two anti-joins (one
    per side); an OR condition would plan as a nested loop. The exclusion set
    is computed once and counted: within `max_broadcast_rows` it is broadcast,
    beyond that only rows that are likely to go are shuffled (see `drop_listed`).
    """
    rows = df.withColumns({"_ds": fingerprint(F.col("src")), "_de": fingerprint(F.col("eng"))})
    return drop_listed(rows, ["_ds", "_de"], digests.select("digest"),
                       max_broadcast_rows=max_broadcast_rows).select(*df.columns)


def dedupe_key(did: Column, pair_id: Column) -> Column:
    """Sort key choosing a group's survivor: smallest (did, pair_id) with a
    null did first; did compared by code points. The raw did rides along as
    the last field, which never decides since pair_id is unique."""
    return F.struct(did.isNotNull().alias("has_did"), F.coalesce(did, F.lit("")).alias("did_key"),
                    pair_id.alias("pair_id"), did.alias("did"))


# The packed survivor key is (did rank + 1, or 0 for a null did) * 2**64 +
# (pair_id + 2**63): one decimal(38,0) that orders like (did, pair_id). It has
# room for 5 * 10**18 ranks.
_SHIFT = Decimal(2 ** 64)
_OFFSET = Decimal(2 ** 63)
_KEY = "decimal(38,0)"


def did_ranks(dids: DataFrame) -> DataFrame:
    """The distinct non-null dids numbered in code-point order, with a
    broadcast hint if they are few."""
    distinct = dids.select("did").where(F.col("did").isNotNull()).distinct()
    ranked, n = count_small(number_rows(distinct, "did", "_rank"))
    return maybe_broadcast(ranked, n)


def _packed_key(rank: Column, pair_id: Column) -> Column:
    hi = F.coalesce(rank + 1, F.lit(0)).cast(_KEY)
    return hi * F.lit(_SHIFT).cast(_KEY) + (pair_id.cast(_KEY) + F.lit(_OFFSET).cast(_KEY))


def dedupe_pairs(df: DataFrame, with_copies: bool = False, dids: DataFrame | None = None) -> DataFrame:
    """One row per (src, eng), across all datasets and languages.

    The survivor is the member with the smallest (did, pair_id), so the result
    is the same on every run and partitioning. Map-side partial aggregation
    keeps a hot pair from piling its rows onto one reducer.

    `dids` is a table whose did column holds every did of `df` (the raw input
    table will do; only that column is scanned). With it, each row's did is
    replaced by its rank and the survivor is the minimum of one packed
    decimal, which Spark hash-aggregates. Without it, the survivor is the
    minimum of a struct, which needs a sort aggregation over the pair texts.
    """
    ranks = did_ranks(dids) if dids is not None else None
    counts = [F.count(F.lit(1)).alias("copies")] if with_copies else []
    extra = ["copies"] if with_copies else []
    if ranks is None:
        g = df.groupBy("src", "eng").agg(F.min(dedupe_key(F.col("did"), F.col("pair_id"))).alias("_k"),
                                         *counts)
        return g.select(F.col("_k.pair_id").alias("pair_id"), F.col("_k.did").alias("did"), "src", "eng",
                        *extra)
    keyed = df.join(ranks, "did", "left").select(
        "src", "eng", _packed_key(F.col("_rank"), F.col("pair_id")).alias("_k"))
    g = keyed.groupBy("src", "eng").agg(F.min("_k").alias("_k"), *counts)
    shift = F.lit(_SHIFT).cast(_KEY)
    low = g.select("*", (F.col("_k") % shift).alias("_low"))
    # Subtract the low part first: the quotient is then an exact integer, where
    # dividing the whole key would round it.
    decoded = low.select(
        (F.col("_low") - F.lit(_OFFSET).cast(_KEY)).cast("long").alias("pair_id"),
        (((F.col("_k") - F.col("_low")) / shift) - 1).cast("long").alias("_rank"), "src", "eng", *extra)
    out = decoded.join(ranks, "_rank", "left")
    return out.select("pair_id", "did", "src", "eng", *extra)


def dedupe_stored(df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The rows that `dedupe_pairs` keeps, for a stored table with unique pair_ids.

    Only digests are shuffled to find the copies; the texts stay where they
    are, whatever their length. That takes reading the table three times, so it
    suits stored rows, not ones that are still to be cleaned.
    """
    rows = df.select(fingerprint(F.col("src")).alias("_ds"), fingerprint(F.col("eng")).alias("_de"), "did", "pair_id")
    repeated = rows.groupBy("_ds", "_de").agg(
        F.min(dedupe_key(F.col("did"), F.col("pair_id"))).alias("_k"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    copies = rows.join(repeated, ["_ds", "_de"]).where(F.col("pair_id") != F.col("_k.pair_id")).select("pair_id")
    return drop_listed(df, ["pair_id"], copies, stored=True, max_broadcast_rows=max_broadcast_rows)


def apply_rules(df: DataFrame, rules: RuleList) -> DataFrame:
    """Keep rows that no rule rejects."""
    return df.where(~R.any_rule(rules))


def tokenize_pairs(df: DataFrame, src: str = "src", eng: str = "eng") -> DataFrame:
    """Add src_tok and eng_tok: Moses-style English tokenization of both
    sides, each row processed once (see `tokenize_columns`)."""
    return tokenize_columns(df, {src: "src_tok", eng: "eng_tok"})


def token_rules(did: Column, src_tok: Column, eng_tok: Column, max_src: int = R.MAX_SRC_TOKENS,
                max_eng: int = R.MAX_ENG_TOKENS) -> RuleList:
    """Rules on tokenized rows, in the order preparation applies them."""
    return [
        ("incomplete", R.is_incomplete(did, src_tok, eng_tok)),
        ("bad_did", R.bad_did(did)),
        ("tokenizer_failed", R.tokenizer_failed(src_tok, eng_tok)),
        ("too_many_tokens", R.too_many_tokens(src_tok, eng_tok, max_src, max_eng)),
        ("long_token", R.has_long_token(src_tok, eng_tok)),
    ]


def legacy_clean_rules(src: Column, eng: Column) -> RuleList:
    """The older rule list on cleaned text: the bare-link rule instead of the
    link rule."""
    return [
        ("empty", R.is_empty(src, eng)),
        ("copy", R.is_copy(src, eng)),
        ("too_long", R.too_long(src, eng)),
        ("ratio", R.bad_ratio(src, eng)),
        ("non_latin", R.non_latin(eng)),
        ("bare_url", R.is_bare_url(src, eng)),
    ]


def legacy_token_rules(did: Column, src_tok: Column, eng_tok: Column) -> RuleList:
    """The older rules on tokenized text: 512 tokens on both sides, then the
    link-residue pass."""
    return [
        ("incomplete", R.is_incomplete(did, src_tok, eng_tok)),
        ("tokenizer_failed", R.tokenizer_failed(src_tok, eng_tok)),
        ("too_many_tokens", R.too_many_tokens(src_tok, eng_tok, 512, 512)),
        ("link_residue", R.has_link_residue(src_tok, eng_tok)),
    ]


def prepare_untokenized(train: DataFrame, heldout: DataFrame | None = None,
                        clean_rules: Callable[[Column, Column], RuleList] = R.clean_text_rules,
                        clean_heldout: bool = True) -> DataFrame:
    """Clean -> cleaned-text rules -> held-out removal -> deduplication.

    `heldout` is the held-out table (src, eng) or None; with `clean_heldout`
    off, its sides are cleaned already and taken as they are.
    """
    return dedupe_pairs(prepare_rows(train, heldout, clean_rules, clean_heldout), dids=train)


def prepare_rows(train: DataFrame, heldout: DataFrame | None = None,
                 clean_rules: Callable[[Column, Column], RuleList] = R.clean_text_rules,
                 clean_heldout: bool = True) -> DataFrame:
    """As `prepare_untokenized`, but with all copies of a pair."""
    cleaned = clean_pairs(train.select("pair_id", "did", "src", "eng"))
    good = apply_rules(cleaned, clean_rules(F.col("src"), F.col("eng")))
    if heldout is not None:
        sides = heldout.select("src", "eng")
        good = decontaminate(good, heldout_digests(clean_pairs(sides) if clean_heldout else sides))
    return good


def prepare_train(train: DataFrame, heldout: DataFrame | None = None, clean_heldout: bool = True) -> DataFrame:
    """The full training preparation; returns pair_id, did, cleaned src and
    eng, and their tokenized forms src_tok and eng_tok. `heldout` and
    `clean_heldout` are as for `prepare_untokenized`."""
    deduped = prepare_untokenized(train, heldout, clean_heldout=clean_heldout)
    tok = tokenize_pairs(deduped)
    rules = token_rules(F.col("did"), F.col("src_tok"), F.col("eng_tok"))
    return apply_rules(tok, rules).select("pair_id", "did", "src", "eng", "src_tok", "eng_tok")


def prepare_train_legacy(train: DataFrame, heldout: DataFrame | None = None) -> DataFrame:
    """The older three-pass preparation: bare-link rule before deduplication,
    512 tokens on both sides and a final link-residue pass."""
    deduped = prepare_untokenized(train, heldout, clean_rules=legacy_clean_rules)
    tok = tokenize_pairs(deduped)
    rules = legacy_token_rules(F.col("did"), F.col("src_tok"), F.col("eng_tok"))
    return apply_rules(tok, rules).select("pair_id", "did", "src", "eng", "src_tok", "eng_tok")


def prepare_heldout(heldout: DataFrame, clean: bool = True) -> DataFrame:
    """Clean and tokenize every held-out row, dropping nothing.

    did null becomes ''. Returns pair_id, did, src_tok, eng_tok, src, eng. One
    projection, no shuffle.
    """
    base = heldout.select("pair_id", F.coalesce(F.col("did"), F.lit("")).alias("did"), "src", "eng")
    if clean:
        base = clean_pairs(base)
    else:
        base = base.select("pair_id", "did", F.coalesce("src", F.lit("")).alias("src"),
                           F.coalesce("eng", F.lit("")).alias("eng"))
    tok = tokenize_pairs(base)
    return tok.select("pair_id", "did", "src_tok", "eng_tok", "src", "eng")
