"""Scan texts for secrets: keys, tokens and passwords.

Known formats are found by their patterns. Other secrets are random strings,
and random strings do not follow the letter sequences of ordinary identifiers.
Two character Markov models, one of random strings and one of identifiers, are
trained from labelled samples; a long word is a secret if the first explains
it much better than the second. Each character depends on the two before it.
"""

from __future__ import annotations

import os
import random
import re
import string
import sysconfig
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bitext.llm.labelled import sample_ids

ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)
# Letters in either case are written out: ignoring case would add letters of other alphabets to the names.
_NAMES = "|".join("_?".join("".join(f"[{c.upper()}{c}]" for c in part) for part in name.split("_"))
                  for name in ("password", "passwd", "secret", "token", "api_key"))
ASSIGNED = re.compile(rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEX_RUN = re.compile("[0-9a-f]{24,}")
MIN_LENGTH = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_LENGTH},}}")
JOINERS = "+/_=-"
LETTERS = string.ascii_letters + string.digits + "+/_=-"
# Alphabets that generated secrets use.
SECRET_ALPHABETS = (string.hexdigits[:16], string.ascii_letters, string.ascii_uppercase + string.digits,
                    string.ascii_letters + string.digits, string.ascii_letters + string.digits + "-_",
                    string.ascii_letters + string.digits + "+/")
CODE = np.full(128, len(LETTERS), np.int64)
CODE[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of secrets in the known formats, in order."""
    found = [(*m.span(), ASSIGN) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(*m.span(), ACCESS) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    found += [(*m.span(), HEX) for m in HEX_RUN.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def random_samples(n: int, seed: int = 7) -> list[str]:
    """Random strings as secrets generators make them: the samples with the label "random"."""
    draw = random.Random(seed)
    return ["".join(draw.choices(draw.choice(SECRET_ALPHABETS), k=draw.randint(20, 64))) for _ in range(n)]


def identifier_samples(words: list[str], n: int, seed: int = 7) -> list[str]:
    """Words joined and numbered as in names, paths and links, and numbers,
    dates and runs of one character: more samples with the label "ordinary"."""
    draw = random.Random(seed)
    parts = [part for word in words for part in re.split("[^A-Za-z]+", word) if part] or ["name"]

    def number() -> str:
        return str(draw.randrange(10 ** draw.randint(1, 4)))

    def sample() -> str:
        form = draw.random()
        if form < 0.05:
            return draw.choice(LETTERS) * draw.randint(20, 80)
        if form < 0.15:
            return draw.choice(["", "", "-", "/", "_"]).join(f"{draw.randrange(10 ** 4):04}" for _ in range(draw.randint(2, 8)))
        chosen = draw.choices(parts, k=draw.randint(1, 4))
        if form < 0.4:
            chosen = [x.capitalize() for x in chosen]
        elif form < 0.55:
            chosen = [x.upper() for x in chosen]
        if draw.random() < 0.6:
            chosen.insert(draw.randint(1, len(chosen)), number())
        return draw.choice(["", "_", "-", "/", "="] if form >= 0.4 else [""]).join(chosen)

    return [sample() for _ in range(n)]


def names_in_code(folder: str | None = None) -> list[str]:
    """Names of eight characters or longer in the Python files of a folder, and
    parts of the paths of all Python files below it: more samples with the label
    "ordinary". The folder defaults to Python's own library."""
    folder = folder or sysconfig.get_path("stdlib")
    found: set[str] = set()
    for at, folders, files in os.walk(folder):
        folders[:] = [x for x in folders if x not in ("site-packages", "__pycache__")]
        for name in (x for x in files if x.endswith(".py")):
            path = os.path.join(at, name)
            found.update(re.findall("[A-Za-z0-9+/_=-]{8,}", path))
            if at == folder:
                with open(path, encoding="utf-8", errors="replace") as file:
                    found.update(re.findall("[A-Za-z_][A-Za-z0-9_]{7,}", file.read()))
    return sorted(found)


def _transitions(samples: Iterable[str], smoothing: float, weight: float) -> np.ndarray:
    """Log-probability of each character after each two others. What follows one
    character counts as `weight` sightings of what follows two, so that rare
    sequences are judged by their pairs."""
    pairs = np.full((len(LETTERS),) * 2, smoothing)
    triples = np.zeros((len(LETTERS),) * 3)
    for sample in samples:
        codes = CODE[np.frombuffer(sample.encode("ascii"), np.uint8)]
        np.add.at(pairs, (codes[:-1], codes[1:]), 1)
        np.add.at(triples, (codes[:-2], codes[1:-1], codes[2:]), 1)
    after_one = pairs / pairs.sum(1, keepdims=True)
    return np.log((triples + weight * after_one) / (triples.sum(2, keepdims=True) + weight))


def train(samples: Iterable[tuple[str, bool]], smoothing: float = 0.5, weight: float = 150) -> np.ndarray:
    """The log-likelihood ratio of each three characters in a row, random against
    ordinary, from samples labelled True if random. Characters outside
    LETTERS must not occur."""
    samples = list(samples)
    return (_transitions((x for x, is_random in samples if is_random), smoothing, weight)
            - _transitions((x for x, is_random in samples if not is_random), smoothing, weight)).ravel()


def unknown_parts(text: str, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """(start, end) of what the known secrets, given in order, leave of each
    candidate, without the character that joined it to them."""
    passed, reach = 0, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        at = max(start, reach)
        while passed < len(known) and known[passed][0] < end:
            a, b, _ = known[passed]
            if a > at:
                yield at + (at > start and text[at] in JOINERS), a - (text[a - 1] in JOINERS)
            at = reach = max(at, reach, b)
            passed += 1
        if at < end:
            yield at + (at > start and text[at] in JOINERS), end


def find_secrets(text: str | None, ratio: np.ndarray, min_ratio: float = 0.5) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets in a text. A candidate, or what known
    secrets leave of it, is random if it is long enough and its mean
    log-likelihood ratio per character is over `min_ratio`."""
    text = text or ""
    found = known_secrets(text)
    for start, end in unknown_parts(text, list(found)):
        if end - start < MIN_LENGTH:
            continue
        codes = CODE[np.frombuffer(text[start:end].encode("ascii"), np.uint8)]
        if ratio[(codes[:-2] * len(LETTERS) + codes[1:-1]) * len(LETTERS) + codes[2:]].mean() > min_ratio:
            found.append((start, end, RANDOM))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def ordinary_samples(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", max_docs: int = 1000,
                     max_samples: int = 50_000) -> list[str]:
    """Words and identifiers, eight characters or longer, outside known
    secrets: the samples with the label "ordinary". They come from the
    `max_docs` documents whose ids have the smallest hashes."""
    chosen = sample_ids(docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")), "_id", max_docs)
    word = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z_-]{7,}(?![A-Za-z0-9+/_=-])"
    words = chosen.select(F.explode(F.array_distinct(F.regexp_extract_all("_text", F.lit(word), F.lit(0)))).alias("w"))
    return [row.w for row in words.distinct().orderBy(F.xxhash64("w"), "w").limit(max_samples).collect()]


def scan_secrets(docs: DataFrame, ratio: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                 min_ratio: float = 0.5) -> DataFrame:
    """One row per document: doc_id and secrets, an array of structs (kind,
    start, end) by start; offsets are code points, the end exclusive.

    Null and empty texts have none. Repeated rows stay. Other columns are
    ignored; an empty table gives an empty result. `ratio` comes from train().
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": kind, "start": a, "end": b} for a, b, kind in find_secrets(x, ratio, min_ratio)]
                             for x in batch], dtype=object)

    return docs.select(F.col(id_col).alias("doc_id"), scan(F.col(text_col).cast("string")).alias("secrets"))
