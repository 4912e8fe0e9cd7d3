"""Written outputs, read back: held-out files, samples, and the corpus
prepared from a folder of files. All sentences are made up for the test."""

from __future__ import annotations

import os

import pytest

from bitext.operators import prepare
from bitext.plans import ingest_jobs, prepare_jobs

PAIR = "pair_id long, did string, src string, eng string"


def _lines(path):
    parts = sorted(n for n in os.listdir(path) if n.startswith("part-"))
    return "".join(open(os.path.join(path, n), encoding="utf-8", newline="").read() for n in parts).splitlines()


def _changed(folder):
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(folder) for n in names}


def test_corpus_from_a_folder_of_files(spark, tmp_path):
    source = tmp_path / "files" / "deep"
    source.mkdir(parents=True)
    texts = {"g-n-1-deu-eng.deu": "Guten &amp; Tag\nverboten hier\nGuten &amp; Tag\n", "g-n-1-deu-eng.eng": "Good day\nforbidden here\nGood  day\n",
             "a-n-1-eng-fra.fra": "Guten & Tag\n\n", "a-n-1-eng-fra.eng": "Good day\nnothing\n",
             "g-m-1-deu-eng.deu": "eins\nzwei\n", "g-m-1-deu-eng.eng": "one\n", "notes.txt": "no dataset\n"}
    for name, text in texts.items():
        (source / name).write_text(text, encoding="utf-8")
    heldout = spark.createDataFrame([("x", "forbidden  here")], "src string, eng string")
    out = str(tmp_path / "out")
    expected = [("a-n-1-eng-fra", 1, "Guten & Tag", "Good day")]
    for _ in range(2):
        prepared = prepare_jobs.run_prepare_folder(spark, str(tmp_path / "files"), heldout, out)
        assert [tuple(r) for r in prepared.collect()] == expected
    assert [tuple(r) for r in spark.read.parquet(f"{out}/errors").collect()] == [("g-m-1-deu-eng", 2, 1)]
    assert spark.read.parquet(f"{out}/pairs").count() == 5


def test_older_preparation_writes_its_text(spark, tmp_path):
    train = spark.createDataFrame([(1, "g-n-1-deu-eng", "Hallo, Welt!", "Hello, world!"), (2, "g-n-1-deu-eng", "", "b")], PAIR)
    pairs = prepare_jobs.run_prepare_legacy(train, train.where("pair_id = 2").select("src", "eng"), str(tmp_path))
    assert [r.pair_id for r in pairs.collect()] == [1]
    assert _lines(f"{tmp_path}/text") == ["g-n-1-deu-eng\tHallo , Welt !\tHello , world !"]


def test_prepared_pairs_are_written_once(spark, tmp_path):
    train = spark.createDataFrame([(1, "g-n-1-deu-eng", "Hallo, Welt!", "Hello, world!"), (2, "g-n-1-deu-eng", "Nein nein", "Held out.")], PAIR)
    heldout = spark.createDataFrame([(9, None, "Tab\there", "Held out.")], PAIR)
    pairs = prepare_jobs.run_prepare(train, heldout, str(tmp_path))
    assert [r.pair_id for r in pairs.collect()] == [1]
    assert _lines(f"{tmp_path}/train/text") == ["g-n-1-deu-eng\tHallo , Welt !\tHello , world !"]
    assert _lines(f"{tmp_path}/heldout/text") == ["\tTab here\tHeld out .\tTab here\tHeld out."]
    before = _changed(tmp_path)
    assert prepare_jobs.run_prepare(train, heldout, str(tmp_path)).count() == 1
    assert _changed(tmp_path) == before


def test_heldout_pairs_are_cleaned_once(spark, tmp_path, monkeypatch):
    calls, clean = [], prepare.clean_pairs
    monkeypatch.setattr(prepare, "clean_pairs", lambda df: calls.append(df) or clean(df))
    train = spark.createDataFrame([(1, "g-n-1-deu-eng", "a &amp;amp; b", "one"), (2, "g-n-1-deu-eng", "a & b", "two"),
                                   (3, "g-n-1-deu-eng", None, "three")], PAIR)
    heldout = spark.createDataFrame([(8, None, "a  &amp;amp; b", None), (8, None, "a  &amp;amp; b", None)], PAIR)
    assert [r.pair_id for r in prepare_jobs.run_prepare(train, heldout, str(tmp_path)).collect()] == [2]
    assert len(calls) == 2


def test_ingested_pairs_and_errors_are_written_once(spark, tmp_path):
    lines = spark.createDataFrame([("x/g-n-1-deu-eng.deu", 1, "a\tb"), ("x/g-n-1-deu-eng.eng", 1, "c"), ("x/g-m-1-deu-eng.deu", 1, "d")],
                                  "file_path string, line_no long, text string")
    assert [tuple(r) for r in ingest_jobs.run_ingest(lines, str(tmp_path)).collect()] == [("g-n-1-deu-eng", 1, "a\tb", "c")]
    assert _lines(f"{tmp_path}/text") == ["g-n-1-deu-eng\ta b\tc"]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/errors").collect()] == [("g-m-1-deu-eng", 1, 0)]
    before = _changed(tmp_path)
    ingest_jobs.run_ingest(lines, str(tmp_path))
    assert _changed(tmp_path) == before
