"""Quality classifier trained from two views of a document.

One classifier sees the text, the other what is known about the document: its
source, language and size. Labels are few, so the two teach each other: in
each round, either hands the documents it is sure about to the other as
further examples. At the end both are calibrated on labelled documents that
neither has seen, and every document gets their combined score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitext.llm.labelled import sample_ids, sample_labelled

# Character kinds by UTF-8 byte: letters, digits, blanks, groups of marks; 3 is everything else.
KINDS = np.full(256, 3, np.int64)
for _kind, _from, _to in ((0, "a", "z"), (1, "A", "Z"), (2, "0", "9")):
    KINDS[ord(_from):ord(_to) + 1] = _kind
for _kind, _marks in enumerate((" ", "\n", ".,;:", "!?", "|", "\"'", "()[]{}", "-_/\\", "#*$%&<>@~+=^`"), 4):
    KINDS[[ord(c) for c in _marks]] = _kind
N_KINDS = int(KINDS.max()) + 1
# Which characters follow each other, dealt into bins by pair of bytes. The odd factor spreads neighbouring pairs.
PAIR_BINS = 256
BINS = (np.arange(1 << 16) * 40503 >> 7) % PAIR_BINS
TEXT_WIDTH = N_KINDS ** 2 + PAIR_BINS + 4
META_BINS = 64
COLUMNS = ("text", "source", "lang")


def text_features(text: str) -> np.ndarray:
    """How often characters, and kinds of characters, follow each other, and how much the text repeats itself."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.int64)
    kinds = KINDS[data]
    pairs = np.r_[np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS ** 2),
                  np.bincount(BINS[data[:-1] << 8 | data[1:]], minlength=PAIR_BINS)]
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    repeats = [1 - len(set(x)) / max(1, len(x)) for x in (words, lines, list(zip(words, words[1:])))]
    return np.r_[np.sqrt(pairs / max(1, len(kinds))), repeats, 1.0]


def metadata_features(text: str, source: str, lang: str) -> np.ndarray:
    found = np.zeros(META_BINS + 3)
    for value in (f"source {source}", f"lang {lang}", f"size {len(text).bit_length()}"):
        found[xxhash.xxh64_intdigest(value) % META_BINS] = 1
    found[META_BINS:] = np.log1p(len(text)) / 10, np.log1p(text.count("\n")) / 10, 1
    return found


def fit_logistic(x: np.ndarray, y: np.ndarray, start: np.ndarray | None = None, penalty: float = 1e-3,
                 steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method from the weights `start`."""
    w = np.zeros(x.shape[1]) if start is None else start.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) / len(y) + penalty * w
        bend = (x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x / len(y) + penalty * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


@dataclass
class QualityModel:
    """Weights of the two views, and of their calibrated combination."""

    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, text: str | None, source: str | None, lang: str | None) -> float:
        """The probability that a document is good."""
        text = text or ""
        views = np.array([text_features(text) @ self.text, metadata_features(text, source or "", lang or "") @ self.metadata, 1])
        return float(1 / (1 + np.exp(-np.clip(views @ self.combined, -30, 30))))


def co_train(labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray, pool: tuple[np.ndarray, np.ndarray],
             rounds: int = 5, share: float = 0.05, sure: float = 0.95) -> QualityModel:
    """Train on both views (text, metadata) of labelled rows and of an unlabelled pool.

    Every fourth labelled row is held out for calibration. In each round a
    view labels at most `share` of the pool for the other one: the rows it is
    surest about, each at least `sure`. With one class only, all scores are
    its share.
    """
    if len(y) < 8 or len(set(y.tolist())) < 2:
        prior = (y.sum() + 1) / (len(y) + 1)
        return QualityModel(np.zeros(TEXT_WIDTH), np.zeros(META_BINS + 3), np.array([0, 0, np.log(prior / max(1 - prior, 1e-6))]))
    held = np.arange(len(y)) % 4 == 3
    seen = [(view[~held], y[~held]) for view in labelled]
    free = [np.ones(len(pool[0]), bool), np.ones(len(pool[0]), bool)]
    weights = [fit_logistic(*examples) for examples in seen]
    for _ in range(rounds if len(pool[0]) else 0):
        for teacher, student in ((0, 1), (1, 0)):
            p = 1 / (1 + np.exp(-np.clip(pool[teacher] @ weights[teacher], -30, 30)))
            certainty = np.where(free[student], np.maximum(p, 1 - p), 0)
            chosen = np.argsort(-certainty, kind="stable")[:max(1, int(share * len(p)))]
            chosen = chosen[certainty[chosen] >= sure]
            free[student][chosen] = False
            x, known = seen[student]
            seen[student] = np.r_[x, pool[student][chosen]], np.r_[known, (p[chosen] > 0.5).astype(float)]
        weights = [fit_logistic(*examples, start) for examples, start in zip(seen, weights)]
    views = np.c_[labelled[0][held] @ weights[0], labelled[1][held] @ weights[1], np.ones(held.sum())]
    return QualityModel(*weights, fit_logistic(views, y[held]))


def train_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_labelled: int = 6000,
                        max_pool: int = 6000, id_col: str = "doc_id") -> QualityModel:
    """Train from at most `max_labelled` labelled and `max_pool` other documents, those whose ids have the smallest hashes.

    Null texts, sources and languages count as empty. Rows without an id are
    not learned from. Without documents or labels, every score is one half.
    """
    wanted = [id_col, *COLUMNS]
    known = sample_labelled(docs.select(*wanted), labels, label_col, max_labelled, id_col)
    others = (sample_ids(docs.select(id_col), id_col, 2 * max_pool).join(labels.select(id_col), id_col, "left_anti")
              .withColumn("quality", F.lit(0)))
    pool = sample_labelled(docs.select(*wanted), others, "quality", max_pool, id_col)

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.Series:
        return pd.Series([np.r_[text_features(t or ""), metadata_features(t or "", s or "", g or "")].astype(np.float32)
                          for t, s, g in zip(texts, sources, langs)], dtype=object)

    rows = known.unionByName(pool.withColumn("label", F.lit(None).cast(known.schema["label"].dataType)))
    rows = rows.select(id_col, "label", features(*[F.col(c).cast("string") for c in COLUMNS]).alias("x")).toArrow().sort_by(id_col)
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(rows), TEXT_WIDTH + META_BINS + 3)
    label = rows["label"].to_pandas()
    has_label = label.notna().to_numpy()

    def views(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[chosen, :TEXT_WIDTH], x[chosen, TEXT_WIDTH:]

    return co_train(views(has_label), (label[has_label] > 0).to_numpy(float), views(~has_label))


def score_quality(docs: DataFrame, model: QualityModel, min_score: float = 0.5, id_col: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, score (the probability that it is good) and kept (score of `min_score` or more).

    Null texts, sources and languages count as empty. Repeated rows stay.
    Other columns are ignored; an empty table gives an empty result.
    """
    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in parts:
            yield pd.Series([model.score(*row) for row in zip(*columns)], dtype=float)

    return (docs.select(F.col(id_col).alias("doc_id"), score(*[F.col(c).cast("string") for c in COLUMNS]).alias("score"))
            .withColumn("kept", F.col("score") >= min_score))
