"""Multiway sentences, withdrawn datasets, word translations, vocabulary sizes
and dataset discovery, on sentences made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pytest
from bitext.operators.catalog import superseded_ids
from bitext.plans import corpus_jobs, ingest_jobs, report_jobs

PAIR = "pair_id long, did string, src string, eng string"


def test_sentences_with_several_languages(spark):
    rows = [(1, "g-n-1-deu-eng", "Hallo", "Hello"), (2, "g-n-1-eng_US-fra_CA", "Salut", "Hello"), (3, "g-n-1-fra-eng", "Bonjour", "Hello"),
            (4, "g-n-1-deu-eng", "Ja", "Yes"), (5, "g-m-1-deu-eng", "Jawohl", "Yes"), (6, "g-n-1-deu-eng", "hallo", "hello"),
            (7, "bad-id", "Hola", "Yes"), (8, None, "Hei", "Yes"), (9, "g-n-1-eng-eng_GB", "Yeah", "Yes")]
    got = {(r.pair_id, r.lang, r.langs) for r in corpus_jobs.multiway_pairs(spark.createDataFrame(rows, PAIR)).collect()}
    assert got == {(1, "deu", 2), (2, "fra", 2), (3, "fra", 2)}


def test_withdrawn_datasets(spark, tmp_path):
    listing = spark.createDataFrame([(1, "g-n-1-deu-eng", "g", "n", "deu", "eng"), (2, "g-n-2-deu-eng", "g", "n", "deu", "eng"),
                                     (3, "g-m-1-deu-eng", "g", "m", "deu", "eng"), (4, "g-k-1-deu-eng", "g", "k", "deu", "eng"),
                                     (5, "g-k-2-deu-eng", "g", "k", "deu", "eng"), (6, "g-k-1-deu-eng", "g", "k", "deu", "eng")],
                                    "seq long, did string, group_name string, name string, lang1 string, lang2 string")
    old = superseded_ids(listing)
    assert {r.did for r in old.collect()} == {"g-n-1-deu-eng", "g-k-2-deu-eng"}
    train = spark.createDataFrame([
        (1, "g-n-1-deu-eng", "Eins eins", "One one"), (2, "g-n-2-deu-eng", " Eins  eins", "One one"), (3, "g-z-1-deu-eng", "Eins eins", "One one"),
        (4, "g-n-1-deu-eng", "Zwei zwei", "Two two"), (5, "g-a-1-deu-eng", "Drei drei", "Three"), (6, "g-n-1-deu-eng", "Drei drei", "Three"),
        (7, "g-n-1-deu-eng", "Gesperrt", "Held out"), (8, None, "Vier vier", "Four")], PAIR)
    heldout = spark.createDataFrame([(99, "g-dev-1-deu-eng", "x", "Held out")], PAIR)
    gone = corpus_jobs.run_withdraw(train, heldout, old, str(tmp_path))
    assert {tuple(r) for r in gone.collect()} == {(1, "g-n-1-deu-eng", 2, "g-n-2-deu-eng"), (4, "g-n-1-deu-eng", None, None)}
    corpus = spark.read.parquet(f"{tmp_path}/corpus").collect()
    assert {tuple(r) for r in corpus} == {(2, "g-n-2-deu-eng", "Eins eins", "One one"), (5, "g-a-1-deu-eng", "Drei drei", "Three"),
                                          (8, None, "Vier vier", "Four")}


def plain_translations(pairs, rounds):
    """Word by word, repeats included."""
    t = defaultdict(lambda: 1.0)
    for _ in range(rounds):
        counts = defaultdict(float)
        for src, eng in pairs:
            for e in eng.split():
                total = sum(t[f, e] for f in src.split())
                for f in src.split():
                    counts[f, e] += t[f, e] / total
        sums = defaultdict(float)
        for (f, _), n in counts.items():
            sums[f] += n
        t = defaultdict(float, {(f, e): n / sums[f] for (f, e), n in counts.items()})
    return t


def test_datasets_of_a_folder(spark, tmp_path):
    (tmp_path / "below").mkdir()
    files = {"g-n-1.0-deu-eng.deu": "ab\n", "g-n-1.0-deu-eng.eng": "", "below/g-n-1-eng_US-fra.fra": "é\n", "notes.txt": "x", "g-n-1-deu-eng": "x",
             "g-m-1-deu-eng.zip": "x"}
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    assert {tuple(r) for r in ingest_jobs.folder_datasets(spark, str(tmp_path)).collect()} == {
        ("g-n-1.0-deu-eng", "g-n-1.0-deu-eng.deu", "g-n-1.0-deu-eng.eng", 3, 0),
        ("g-n-1-eng_US-fra", "g-n-1-eng_US-fra.fra", "g-n-1-eng_US-fra.eng_US", 3, None),
        ("g-m-1-deu-eng", "g-m-1-deu-eng.deu", "g-m-1-deu-eng.eng", None, None)}


def test_frequent_terms(spark, tmp_path):
    rows = [(i, None, None, " ".join(["often"] * 3 + [f"w{i % 500}"])) for i in range(2000)]
    spark.createDataFrame(rows, PAIR).write.parquet(f"{tmp_path}/train_pairs.parquet")
    top = report_jobs.approx_top_terms(spark, str(tmp_path), 5).collect()
    assert tuple(top[0]) == ("often", 6000, 1) and [r.rank for r in top] == [1, 2, 3, 4, 5] and {r.est_freq for r in top[1:]} == {4}
