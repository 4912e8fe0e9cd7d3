"""Streams: files split over batches, late files, stops and repeated batches."""

from __future__ import annotations

import pytest

from bitext.streaming import jobs as S

LINE = "file_path string, line_no long, text string"
PAIR = "pair_id long, did string, src string, eng string"


@pytest.fixture
def arrivals(spark, tmp_path):
    """A folder in which each call lands one more file of rows for a stream."""
    def start(schema):
        landing = str(tmp_path / "landing")

        def land(*rows):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)

        def stream():
            return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        return land, stream
    return start


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_pairs_a_file_that_arrives_in_two_batches(spark, tmp_path, arrivals):
    land, stream = arrivals(LINE)
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    src, eng = "x/g-n-1-deu-eng.deu", "x/g-n-1-deu-eng.eng"

    def run():
        S.ingest(stream(), out, progress).awaitTermination()
        return _rows(S.ingested_pairs(spark, out)), _rows(S.alignment_errors(spark, out))

    land((src, 1, "eins"))
    assert run() == ([], [("g-n-1-deu-eng", 1, 0)])
    land((eng, 1, "one"))
    assert run() == ([("g-n-1-deu-eng", 1, "eins", "one")], [])
    land((src, 2, "zwei"), ("x/notes.txt", 1, "no dataset"))
    assert run() == ([], [("g-n-1-deu-eng", 2, 1)])
    land((eng, 2, "two"))
    land(("x/g-m-1-eng-fra.fra", 1, "un"), ("x/g-m-1-eng-fra.eng", 1, "one"))
    expected = [("g-m-1-eng-fra", 1, "un", "one"), ("g-n-1-deu-eng", 1, "eins", "one"),
                ("g-n-1-deu-eng", 2, "zwei", "two")]
    assert run() == (expected, [])
    assert run() == (expected, [])


def test_prepare_survives_a_stopped_write_and_merges_versions(spark, tmp_path, arrivals, monkeypatch):
    land, stream = arrivals(PAIR)
    out, progress = str(tmp_path / "out"), str(tmp_path / "progress")
    heldout = spark.createDataFrame([("geheim satz", "secret words")], "src string, eng string")

    def run():
        S.prepare(stream(), heldout, out, progress, merge_every=2).awaitTermination()

    land((5, "b", "guten tag", "good day"), (6, "b", "geheim  satz", "known words"))
    run()
    assert _rows(S.prepared_pairs(spark, out)) == [(5, "b", "guten tag", "good day")]

    land((7, "a", "guten  tag", "good day"), (8, "c", "gute nacht", "good night"))
    write = S.write_version

    def stop_half_way(df, path, number, *args):
        version = write(df, path, number, *args)
        (tmp_path / "out" / "batches" / f"version={version}" / "_SUCCESS").unlink()
        raise RuntimeError("stopped")

    monkeypatch.setattr(S, "write_version", stop_half_way)
    with pytest.raises(Exception, match="stopped"):
        run()
    assert _rows(S.prepared_pairs(spark, out)) == [(5, "b", "guten tag", "good day")]

    monkeypatch.setattr(S, "write_version", write)
    run()
    expected = [(7, "a", "guten tag", "good day"), (8, "c", "gute nacht", "good night")]
    assert _rows(S.prepared_pairs(spark, out)) == expected
    assert len(S.complete_versions(spark, f"{out}/merged")) == 1
    land((9, "d", "gute nacht", "good night"))
    run()
    assert _rows(S.prepared_pairs(spark, out)) == expected
