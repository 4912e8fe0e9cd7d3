"""Corpus BLEU and chrF2 against plain-Python versions on made-up system
outputs, including empty, repeated and lowercased hypotheses."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from bitext.operators import scoring as S


def _grams(seq, n):
    return Counter(tuple(seq[i:i + n]) for i in range(len(seq) - n + 1))


def _bleu(rows):
    m, h = [0] * 4, [0] * 4
    c = r = 0
    for hyp, ref in rows:
        ht, rt = hyp.split(), ref.split()
        c, r = c + len(ht), r + len(rt)
        for n in range(1, 5):
            hg, rg = _grams(ht, n), _grams(rt, n)
            m[n - 1] += sum(min(v, rg[g]) for g, v in hg.items())
            h[n - 1] += max(len(ht) - n + 1, 0)
    p = [m[i] / h[i] if h[i] else 0.0 for i in range(4)]
    if min(p) == 0:
        return 0.0
    bp = 1.0 if c > r else (0.0 if c == 0 else math.exp(1 - r / c))
    return 100 * bp * math.exp(sum(math.log(x) for x in p) / 4)


def _chrf(rows, beta=2.0):
    cm, ch, cr = [0] * 6, [0] * 6, [0] * 6
    for hyp, ref in rows:
        hs, rs = "".join(hyp.split()), "".join(ref.split())
        for n in range(1, 7):
            hg, rg = _grams(list(hs), n), _grams(list(rs), n)
            cm[n - 1] += sum(min(v, rg[g]) for g, v in hg.items())
            ch[n - 1] += max(len(hs) - n + 1, 0)
            cr[n - 1] += max(len(rs) - n + 1, 0)
    p = sum(cm[i] / ch[i] if ch[i] else 0.0 for i in range(6)) / 6
    r = sum(cm[i] / cr[i] if cr[i] else 0.0 for i in range(6)) / 6
    if p == 0 and r == 0:
        return 0.0
    return 100 * (1 + beta ** 2) * p * r / (beta ** 2 * p + r)


def test_corpus_scores_match_brute_force(spark):
    rnd = random.Random(11)
    words = "the cat sat on a mat with its hat and bat".split()
    rows = []
    for i in range(80):
        ref = " ".join(rnd.choice(words) for _ in range(rnd.randint(1, 12)))
        hyp = " ".join(w if rnd.random() < 0.7 else rnd.choice(words) for w in ref.split())
        rows.append(("A", i, hyp, ref))
        rows.append(("B", i, ref.upper() if i % 3 else "", ref))
    rows.append(("A", 0, rows[0][2], rows[0][3]))
    df = spark.createDataFrame(rows, "system string, pair_id long, hyp string, ref string")
    got = {r["system"]: r for r in S.score_systems(df).collect()}
    for system in ("A", "B"):
        distinct = {(p, hyp, ref) for s, p, hyp, ref in rows if s == system}
        pairs = [(hyp, ref) for _, hyp, ref in distinct]
        assert got[system]["bleu"] == pytest.approx(_bleu(pairs), abs=1e-9)
        assert got[system]["chrf2"] == pytest.approx(_chrf(pairs), abs=1e-9)


def test_bootstrap_compares_systems_on_shared_sentences(spark):
    rnd = random.Random(5)
    words = "the cat sat on a mat with its hat and bat".split()
    refs = [" ".join(rnd.choice(words) for _ in range(8)) for _ in range(40)]

    def noisy(ref, share):
        return " ".join(w if rnd.random() < share else "x" for w in ref.split())

    outputs = {"good": [noisy(r, 0.9) for r in refs], "near": [noisy(r, 0.88) for r in refs],
               "bad": [noisy(r, 0.6) for r in refs]}
    rows = [(s, i, hyp, refs[i]) for s, hyps in outputs.items() for i, hyp in enumerate(hyps) if s != "near" or i > 4]
    rows += rows[:3] + [("alone", 99, "a b", "a b")]
    df = spark.createDataFrame(rows, "system string, pair_id long, hyp string, ref string")
    got = {(r.system_a, r.system_b): r for r in S.compare_systems(df).collect()}
    assert set(got) == {("bad", "good"), ("bad", "near"), ("good", "near")}
    for (a, b), row in got.items():
        ids = [i for i in range(40) if "near" not in (a, b) or i > 4]
        assert row.rows == len(ids)
        pairs = {s: [(outputs[s][i], refs[i]) for i in ids] for s in (a, b)}
        assert row.bleu_a == pytest.approx(_bleu(pairs[a])) and row.bleu_b == pytest.approx(_bleu(pairs[b]))
        wins = 0
        for _ in range(500):
            drawn = rnd.choices(range(len(ids)), k=len(ids))
            wins += _bleu([pairs[a][i] for i in drawn]) > _bleu([pairs[b][i] for i in drawn])
        assert row.a_wins == pytest.approx(wins / 500, abs=0.08)
        assert row.a_wins + row.b_wins <= 1


def test_resampled_blocks_add_up_to_whole_test_sets(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(S, "BOOTSTRAP_BLOCK", 4)
    drawn = [S._resampled_sums(pd.DataFrame({"system_a": "a", "system_b": "b", "block": k, "rows": 10,
                                             "pair_id": range(n), "one": 1}), ["one"], 50, 1)["one"]
             for k, n in enumerate((4, 4, 2))]
    assert (sum(drawn) == 10).all() and drawn[0].nunique() > 1


def test_matches_of_many_rows_at_once_equal_counted_ngrams(spark):
    texts = [("a b a b c", "a b c a b"), ("", "x"), ("same same", "same same same"), ("ab", ""), ("é😀é😀", "é😀é")] * 3
    df = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "pair_id long, hyp string, ref string")
    rows = S.sentence_chrf_stats(S.sentence_bleu_stats(df)).collect()
    assert len(rows) == len(texts)

    def matches(hyp, ref, n):
        hyp, ref = (Counter(tuple(t[i:i + n]) for i in range(len(t) - n + 1)) for t in (hyp, ref))
        return sum((hyp & ref).values())

    for r in rows:
        assert [r[f"m{n}"] for n in range(1, 5)] == [matches(r.hyp.split(), r.ref.split(), n) for n in range(1, 5)]
        assert [r[f"cm{n}"] for n in range(1, 7)] == [
            matches(r.hyp.replace(" ", ""), r.ref.replace(" ", ""), n) for n in range(1, 7)]


def test_ngrams_are_matched_in_batches(spark):
    df = spark.createDataFrame([("s", 1, "a b", "a b")], "system string, pair_id long, hyp string, ref string")
    plan = S.score_systems(df)._jdf.queryExecution().executedPlan().toString()
    assert "word_matches" in plan and "char_matches" in plan
