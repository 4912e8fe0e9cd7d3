"""Mix a corpus to target shares of its domains.

A document can belong to several domains in part. A classifier trained from a
labelled table gives each document its probabilities over the domains, and a
least-squares fit finds how often to take each document, so that the expected
tokens of every domain match the targets. The fit is a projected gradient
descent: rates are never negative, start at 1 and change no more than needed.
Steps are scaled by the tokens that the domains hold and share, so small
domains reach their targets as fast as large ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitext.operators.common import materialize

SPACES = r"[\x20\x09-\x0D]+"


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), SPACES), "")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id",
                      text_col: str = "text", n_words: int = 64) -> DataFrame:
    """doc_id, tokens (words) and posterior, an array of probabilities in the order of `domains`.

    A naive Bayes classifier over the `n_words` words that tell the domains of
    `labelled` (column `label`) apart best. Rows with other labels are not used.
    """
    known = materialize(labelled.select(F.col("label").cast("string").alias("label"), F.array_distinct(_words(text_col)).alias("words"))
                        .where(F.col("label").isin(domains)))
    per_domain = [F.count_if(F.col("label") == d).cast("double").alias(f"n{i}") for i, d in enumerate(domains)]
    sizes = np.array(known.agg(*per_domain).first(), float)
    shares = [F.col(f"n{i}") / max(1.0, n) for i, n in enumerate(sizes)]
    spread = F.greatest(*shares) - F.least(*shares) if len(domains) > 1 else shares[0]
    best = (known.select("label", F.explode("words").alias("word")).groupBy("word").agg(*per_domain)
            .orderBy(spread.desc(), "word").limit(n_words).collect())
    vocabulary = F.lit([row.word for row in best]) if best else F.array().cast("array<string>")
    weights = [F.lit([0.0, *(float(np.log((row[f"n{i}"] + 0.5) / (n + 1))) for row in best)]) for i, n in enumerate(sizes)]
    priors = np.log((sizes + 1) / (sizes + 1).sum())
    rows = docs.select(F.col(id_col).alias("doc_id"), _words(text_col).alias("words"))
    rows = rows.select("doc_id", F.size("words").cast("long").alias("tokens"), F.transform(
        F.array_intersect("words", vocabulary), lambda w: F.array_position(vocabulary, w).cast("int")).alias("found"))

    def log_odds(prior: float, weight: Column) -> Column:
        return F.aggregate("found", F.lit(prior), lambda total, i: total + F.get(weight, i))

    rows = rows.withColumn("logs", F.array(*map(log_odds, priors.tolist(), weights)))
    rows = rows.withColumn("odds", F.transform("logs", lambda x: F.exp(x - F.array_max("logs"))))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return rows.withColumn("total", total).select(
        "doc_id", "tokens", F.transform("odds", lambda x: F.round(x / F.col("total"), 3)).alias("posterior"))


def _rate(steps: list[list[float]]) -> Column:
    """The rate of a document after the given steps: each takes its share of the domains' excess away."""
    if not steps:
        return F.lit(1.0)
    return F.aggregate(F.lit(steps), F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - _dot(F.col("posterior"), step)))


def fit_steps(members: DataFrame, weights: list[float], total_tokens: float | None = None,
              tolerance: float = 0.002, patience: int = 20) -> list[list[float]]:
    """The gradient steps that bring the domains' expected tokens to their targets.

    Documents of equal posteriors get equal rates, so their tokens are added
    up first. `total_tokens` is the size of the mix; by default the smallest,
    and 2% over, at which no domain has to lose tokens. Each domain ends within
    `tolerance` of its target, as a share of it (of the largest target, for a
    target of 0). Each step brings the fit closer; if `patience` steps
    together gain less than 5%, no rates reach the targets: a ValueError.
    """
    k = len(weights)
    groups = materialize(members.groupBy("posterior").agg(F.sum("tokens").cast("double").alias("tokens")))
    at = [F.col("posterior")[i] for i in range(k)]
    sums = groups.agg(*[F.sum(F.col("tokens") * x) for x in at], *[F.sum(F.col("tokens") * x * y) for x in at for y in at]).first()
    have = np.array([x or 0.0 for x in sums[:k]])
    if not have.sum():
        return []
    shares = np.array(weights) / sum(weights)
    size = total_tokens or 1.02 * max(h / s for h, s in zip(have, shares) if s > 0)
    scale = np.linalg.pinv(np.array([x or 0.0 for x in sums[k:]]).reshape(k, k) / size, hermitian=True)
    allowed = tolerance * np.where(shares > 0, shares, shares.max())
    steps: list[list[float]] = []
    misses: list[float] = []
    while (np.abs(excess := have / size - shares) > allowed).any():
        misses.append(float(np.sqrt(max(0.0, excess @ scale @ excess))))
        if len(misses) > patience and misses[-1] >= 0.95 * misses[-1 - patience]:
            raise ValueError(f"no rates reach the target shares {shares.round(4).tolist()}; "
                             f"the closest mix has {(have / have.sum()).round(4).tolist()}")
        steps.append((scale @ excess).tolist())
        have = np.array(groups.withColumn("rate", _rate(steps)).agg(*[F.sum(F.col("tokens") * F.col("rate") * x) for x in at]).first())
    return steps


def mix_domains(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], total_tokens: float | None = None,
                id_col: str = "doc_id", text_col: str = "text", seed: int = 11) -> DataFrame:
    """One row per document: doc_id, tokens, domain (the likeliest), posterior,
    rate (how often to take it) and copies (the rate rounded up or down by a
    draw that depends on the id and `seed` alone).

    `targets` maps domains to their shares of the mixed tokens. Null and empty
    texts have no tokens and the labelled table's shares as posterior.
    Repeated rows stay and get equal copies. Other columns are ignored; an
    empty table gives an empty result. Targets that no rates can reach raise a
    ValueError.
    """
    if not targets or min(targets.values()) < 0 or sum(targets.values()) <= 0:
        raise ValueError("targets need shares of 0 or more, and one above 0")
    domains = list(targets)
    members = materialize(domain_posteriors(docs, labelled, domains, id_col, text_col))
    steps = fit_steps(members, list(targets.values()), total_tokens)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    likeliest = F.get(F.lit(domains), F.array_position("posterior", F.array_max("posterior")).cast("int") - 1)
    return members.withColumn("rate", _rate(steps)).select(
        "doc_id", "tokens", likeliest.alias("domain"), "posterior", "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies"))
