"""The corpus stages on odd rows, all made up for the tests: null ids, ids
that several documents share, repeated rows, and no rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = " ".join(f"w{i % 37}x{i % 11}" for i in range(300))
OTHER = " ".join(f"v{i % 41}y{i % 7}" for i in range(300))


@pytest.fixture()
def stored(spark, scratch):
    """Stores documents of the given (id, text) and returns them as read."""
    def store(rows, stored_as_file=True):
        docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS)
        if not stored_as_file:
            return docs
        path = f"{scratch}/docs-{len(rows)}"
        docs.repartition(3).write.parquet(path)
        return spark.read.parquet(path)
    return store


def rows_of(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)


@pytest.mark.parametrize("as_file", [True, False])
def test_exact_copies_go_whatever_their_ids(spark, stored, as_file):
    docs = stored([(7, "a b"), (7, "a b"), (7, "other"), (None, "A b"), (None, "alone"), (8, None), (9, "")], as_file)
    assert rows_of(pipeline.drop_exact_copies(spark, docs, "")) == sorted(
        [(7, "a b"), (7, "other"), (None, "alone"), (9, "")], key=repr)


def test_near_copies_go_and_others_with_their_id_stay(spark, stored):
    docs = stored([(1, PROSE), (7, PROSE + " end"), (7, OTHER), (None, OTHER), (3, "short"), (3, "short")])
    kept = rows_of(pipeline.drop_near_copies(spark, docs, ""))
    assert kept == sorted([(1, PROSE), (None, OTHER), (3, "short")], key=repr)


def write_labels(spark, scratch, rows):
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")


def test_only_rejected_rows_go(spark, stored, scratch):
    draw = random.Random(4)

    def text(good):
        words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(60)]
        return " ".join(words) + "." if good else "!! ".join(words).upper()

    known = [(i, text(i % 2)) for i in range(80)]
    odd = [(500, text(True)), (500, text(False)), (None, text(True)), (None, text(False))]
    write_labels(spark, scratch, [(i, i % 2, 0) for i in range(80)])
    kept = rows_of(pipeline.drop_low_quality(spark, stored(known + odd), scratch))
    assert kept == sorted([r for r in known if r[0] % 2] + [odd[0], odd[2]], key=repr)


def test_mixing_repeats_each_row_by_itself(spark, stored, scratch, monkeypatch):
    english, german = "the cat of house " * 30, "der hund und haus " * 30
    rows = [(i, english + str(i)) for i in range(30)] + [(i, german + str(i)) for i in range(20, 30)] + [(None, german), (None, english)]
    docs = stored(rows, False).selectExpr("doc_id", "text", "if(text like 'der%', 'de', 'en') lang", "source", "n_chars")
    write_labels(spark, scratch, [(i, 1, 0) for i in range(30)])
    monkeypatch.setattr(pipeline.jobs, "LANGUAGE_TARGETS", {"en": 0.5, "de": 0.5})
    mixed = rows_of(pipeline.mix_languages(spark, docs, scratch))
    assert set(mixed) == set(rows)
    assert 0.8 < sum(t.startswith("der") for _, t in mixed) / sum(t.startswith("the") for _, t in mixed) < 1.25


def test_encoding_keeps_every_row(spark, stored, tokenizer_dir):
    encoded = pipeline.encode(spark, stored([(None, "a b"), (1, "a b"), (1, "c"), (2, None)]), "")
    assert sorted((r.doc_id or 0, r.n_tokens) for r in encoded.collect()) == [(0, 2), (1, 1), (1, 2), (2, 0)]


def test_no_documents(spark, stored, scratch, tokenizer_dir):
    docs = stored([])
    write_labels(spark, scratch, [])
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0
