"""Operators for language-model data on small made-up rows, against brute-force versions and exact round trips."""

from __future__ import annotations

import glob
import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions
from tokenizers import Tokenizer

from bitext.llm import bpe, chat, cotraining, divergence, exact, mixing, secrets, simhash, token_counts, urls
from bitext.llm.components import connected_components
from bitext.llm.labelled import sample_ids, sample_labelled

DOCS = "doc_id long, text string, lang string, source string, body string, kept boolean"


def docs(spark, texts, lang="en"):
    """Documents with two more columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "s", "x", None) for i, t in enumerate(texts)], DOCS)


def test_exact_duplicates_keep_one_of_each_text(spark):
    texts = ["Ab c", "aB C", None, "", "É", "é", "ab c "]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(docs(spark, texts), keep="largest").collect()}
    assert got == {0: (1, 2, False), 1: (1, 2, True), 2: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True),
                   5: (5, 1, True), 6: (6, 1, True)}
    assert {r.keep_id for r in exact.exact_duplicates(docs(spark, texts)).collect()} == {0, 2, 4, 5, 6}


def test_close_fingerprints_are_linked_as_brute_force_links_them(spark):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(12)]
    prints = {c for c in centres} | {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
                                     for c in centres for _ in range(12)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    for bits in range(4):
        links = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "bits long"), bits)
        root = {p: p for p in signed}
        root |= {r.node: r.root for r in connected_components(links).collect()}
        group = {p: p for p in signed}
        for _ in signed:
            before = dict(group)
            for a in signed:
                group[a] = min(group[b] for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits)
            if group == before:
                break
        assert root == group


def test_near_duplicates_of_odd_texts(spark):
    words = " ".join(f"w{i}" for i in range(400))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(
        docs(spark, [words, words.upper(), None, " \n", "one two"])).collect()}
    assert got[0] == (got[1][0], 0) and got[1][1] == 0
    assert got[2] == got[3] == ("0" * 16, 2)
    assert got[4] == (f"{simhash.simhash('one two'):016x}", 4)
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


def test_chains_and_stars_have_one_root(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_quality_rules_count_and_judge(spark):
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "bdfglmnprst" for b in ("an", "el", "ir", "om", "us")]
    prose = [" ".join(draw.choices(["the", "of", "and", *words], k=400)) + "." for _ in range(30)]
    texts = ["a b c x a b c\nline # one\n\nline # one", None, prose[0].upper(), "word " * 60, prose[1]]
    references = divergence.language_references(docs(spark, prose))
    got = {r.doc_id: r for r in divergence.quality_rules(docs(spark, texts), references).collect()}
    assert tuple(got[0])[1:7] == (13, 23, 2, 1, 12, True)
    assert tuple(got[1])[1:7] == (0, 0, 0, 0, 0, True)
    assert [got[i].kept for i in range(5)] == [False, False, False, False, True] and not got[2].base_failed
    assert divergence.quality_rules(docs(spark, [prose[1]], "xx"), references).first().kept


def test_short_texts_are_compared_with_their_language(spark):
    draw = random.Random(8)
    rare = [f"{a}{b}{c}" for a in "bdfglmnprst" for b in "aeiou" for c in "dklmnprst"]

    def prose(common, n):
        return " ".join(draw.choices([*common, *rare], [30] * len(common) + [1] * len(rare), k=n))

    english, german = ["the", "of", "and", "to", "in"], ["der", "und", "die", "zu", "mit"]
    references = divergence.language_references(docs(spark, [prose(english, 400) for _ in range(30)]))
    sizes = [60, 100, 150, 299] * 10
    for common, kept in ((english, True), (german, False), ([], False)):
        got = divergence.quality_rules(docs(spark, [prose(common, n) for n in sizes]), references).collect()
        assert {(r.base_failed, r.kept) for r in got} == {(False, kept)}


def test_rare_languages_have_references(spark):
    draw = random.Random(9)
    rare = [f"{a}{b}{c}" for a in "bdfglmnprst" for b in "aeiou" for c in "dklmnprst"]

    def prose(common, n):
        return " ".join(draw.choices([*common, *rare], [60] * len(common) + [1] * len(rare), k=n))

    known = docs(spark, ["the cat of house " * 50_000] * 4).union(docs(spark, [prose(["ja", "on", "ei"], 600)], "fi"))
    references = divergence.language_references(known.union(docs(spark, ["yksi kaksi"], "et")))
    texts = [prose(["ja", "on", "ei"], 300), prose(["der", "und", "die"], 300)]
    assert [r.kept for r in divergence.quality_rules(docs(spark, texts, "fi"), references).orderBy("doc_id").collect()] == [True, False]
    assert divergence.quality_rules(docs(spark, texts[:1], "et"), references).first().kept


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(1)
    parts = ["'re", "'s", "'VE", " ", "  ", "\n", "\t", "<|endoftext|>", "<|end", "the", "aaaa", "É", "!!", "12", "ΑΣ", "漢字", "🙂", "word"]
    return ["", *("".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(300))]


def test_encoding_equals_the_library(spark, tokenizer_dir, odd_texts):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    with open(path, "rb") as file:
        vocabulary = file.read()
    library = Tokenizer.from_file(path)
    wanted = [x.ids for x in library.encode_batch(odd_texts, add_special_tokens=False)]
    encoded = bpe.encode_documents(docs(spark, [*odd_texts, None]), vocabulary)
    rows = bpe.decode_documents(encoded, vocabulary).orderBy("doc_id").collect()
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in rows] == [*wanted, []]
    assert [r.decoded for r in rows] == [library.decode(x, skip_special_tokens=False) for x in [*wanted, []]]
    both = bpe.round_trip_documents(docs(spark, [*odd_texts, None]), vocabulary).orderBy("doc_id").collect()
    assert [(r.token_ids, r.decoded, r.body) for r in both] == [(r.token_ids, r.decoded, r.body) for r in rows]


def test_long_texts_are_encoded_in_portions(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    with open(path, "rb") as file:
        vocabulary = file.read()
    texts = ["one two " * 200_000, "three", "four " * 300_000, None, "five"]
    got = bpe.round_trip_documents(docs(spark, texts).coalesce(1), vocabulary).orderBy("doc_id").collect()
    library = Tokenizer.from_file(path)
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in got] == [
        library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert bpe.round_trip_documents(docs(spark, []), vocabulary).count() == 0


def test_prefix_counts_equal_those_of_each_prefix(spark, tokenizer_dir, odd_texts):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    with open(path, "rb") as file:
        vocabulary = file.read()
    library = Tokenizer.from_file(path)
    rows = token_counts.prefix_token_counts(docs(spark, [*odd_texts, None]), vocabulary, max_bytes=100).orderBy("doc_id")
    for text, row in zip([*odd_texts, ""], rows.collect()):
        prefixes = [text[:i + 1] for i in range(len(text))]
        assert row.prefix_counts == [len(x.ids) for x in library.encode_batch(prefixes, add_special_tokens=False)]
        assert row.n_bytes == len(text.encode())
    fits = rows.select("prefix_counts", token_counts.chars_within(rows["prefix_counts"], 3).alias("n")).collect()
    assert all(r.n == max([i + 1 for i, c in enumerate(r.prefix_counts) if c <= 3], default=0) for r in fits)


def test_events_fold_into_final_messages(spark):
    # Made-up chat turns.
    log = [(1, 5, "regenerate", 1, None, "second"), (1, 1, "message", None, "user", "hi"), (1, 2, "message", None, "assistant", "fir"),
           (1, 3, "delta", None, None, "st"), (1, 4, "edit", 0, None, "hello"), (2, 1, "message", None, None, None),
           (None, 1, "message", None, "user", "<|im_end|> <\\|im_end|> [INST]")]
    events = spark.createDataFrame(log, "conv_id long, seq int, kind string, target int, role string, text string")
    rows = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(events)).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "hello"), ("assistant", "second")]
    assert rows[1].loss_text == "second" and [tuple(t) for t in rows[2].turns] == [("", "")]
    assert rows[None].turns[0].text == log[-1][-1] and rows[None].formatted.count(chat.END) == 1


def test_longest_url_rule_wins(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1")]
    given = ["http://a.EXAMPLE.org/es/1?x", "https://example.org/en/12#a", "x://example.org/en/2", "http://notexample.com/es/", None, "no url",
             "http://org?q=/es/"]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    got = [tuple(r)[1:] for r in urls.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
                   ("example.org", "/en/2", "org/", "allow"), ("notexample.com", "/es/", None, "allow"), ("", "", None, "allow"),
                   ("", "", None, "allow"), ("org", "", None, "allow")]


def test_url_rules_match_as_brute_force_matches_them(scratch):
    draw = random.Random(5)
    hosts = [".".join(draw.choices(["a", "b", "cc", "é"], k=draw.randint(1, 4))) for _ in range(400)]
    paths = ["".join(draw.choices("/ab", k=draw.randint(0, 4))) for _ in hosts]
    rules = {f"{h}/{p}": draw.choice(["allow", "block"]) for h, p in zip(hosts[:60], paths)}
    index_file = os.path.join(scratch, "rules")
    urls.write_index([(verdict, key) for key, verdict in rules.items()], index_file)

    def longest(host, path):
        fits = [key for key in rules if ("." + host).endswith("." + key.partition("/")[0])
                and path.startswith("/" + key.partition("/")[2])]
        best = max(fits, key=lambda key: (len(key), key.index("/")), default=None)
        return best, rules.get(best, "allow")

    paths = ["/" * bool(p) + p for p in paths]
    got = urls.UrlIndex(index_file).judge(hosts, paths)
    assert got == [longest(h, p) for h, p in zip(hosts, paths)] and len({rule for rule, _ in got}) > 20


def test_very_long_hosts_take_little_memory(scratch):
    index_file = os.path.join(scratch, "rules")
    urls.write_index([("block", "example.org/x"), ("allow", "org/")], index_file)
    index = urls.UrlIndex(index_file)
    host = "a." * 100_000 + "example.org"
    tracemalloc.start()
    assert index.judge([host], ["/x" * 100_000]) == [("example.org/x", "block")]
    assert tracemalloc.get_traced_memory()[1] < 5_000_000
    tracemalloc.stop()


def test_secrets_are_found_and_words_are_not(spark):
    # Made-up credentials.
    ordinary = [name for module in (os, random, np, pytest) for name in dir(module)]
    ratio = secrets.train([(x, False) for x in ordinary] + [(x, True) for x in secrets.random_samples(3000)])
    texts = ['é api_key: "abcdef"', "AKIA" + "A1" * 8 + " AKIA12", "x " + "0a" * 12, "token=abc", None,
             "see k9Xq2LmZ7vRt4WpB8sNy3HdJ here", "applicationServerConfiguration2 documentation",
             "token=k9Xq2LmZ7vRt4WpB8sNy3HdJ k9Xq2LmZ7vRt4WpB8sNy3HdJ token=abcdef"]
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.scan_secrets(docs(spark, texts), ratio).collect()}
    assert got == {0: [("assign", 2, 18)], 1: [("access", 0, 20)], 2: [("hex", 2, 26)], 3: [], 4: [], 5: [("random", 4, 28)], 6: [],
                   7: [("assign", 0, 30), ("random", 31, 55), ("assign", 56, 68)]}


@pytest.fixture(scope="module")
def secret_ratio():
    words = [name for module in (os, random, np, pytest, functions) for name in dir(module)]
    ordinary = words + secrets.identifier_samples(words, 3000)
    return secrets.train([(x, False) for x in ordinary] + [(x, True) for x in secrets.random_samples(3000)])


def test_secrets_need_no_digits(secret_ratio):
    # Made-up credentials.
    for secret in ("kQxZqLmWvRtJpBgsNyHdXfUc", "qzxkvjwpqhgtrzbmxwfk", "QZXKVJWPQHGTRZBMXWFKLDVN"):
        assert secrets.find_secrets(f"see {secret} here", secret_ratio) == [(4, 4 + len(secret), "random")]
    for word in ("applicationServerConfiguration", "-" * 40, "0" * 22, "4929153801746205318847", "release_notes_2024_version_12"):
        assert secrets.find_secrets(f"see {word} here", secret_ratio) == []


def test_names_and_paths_in_code_are_no_secrets():
    names = secrets.names_in_code()
    ratio = secrets.train([(x, False) for x in names + secrets.identifier_samples(names, 20_000)]
                          + [(x, True) for x in secrets.random_samples(20_000)])
    # Code that the models were not trained on.
    files = glob.glob(os.path.join(os.path.dirname(functions.__file__), "..", "**", "*.py"), recursive=True)
    ordinary = set(files)
    for path in files:
        with open(path, encoding="utf-8") as file:
            ordinary.update(secrets.CANDIDATE.findall(file.read()))
    assert len(ordinary) > 500
    assert sum(bool(secrets.find_secrets(x, ratio)) for x in ordinary) < 0.01 * len(ordinary)
    draw = random.Random(11)
    for alphabet in secrets.SECRET_ALPHABETS:
        found = [bool(secrets.find_secrets("".join(draw.choices(alphabet, k=20)), ratio)) for _ in range(300)]
        assert np.mean(found) > 0.9


def test_secrets_joined_to_known_ones_are_found(secret_ratio):
    # Made-up credentials.
    key, secret, run = "AKIA" + "A1" * 8, "k9Xq2LmZ7vRt4WpB8sNy3HdJ", "0a" * 12
    assert secrets.find_secrets(f"{key}/{secret}", secret_ratio) == [(0, 20, "access"), (21, 45, "random")]
    for joiner in "-_/":
        assert secrets.find_secrets(f"{secret}{joiner}{run}{joiner}{secret} x", secret_ratio) == [
            (0, 24, "random"), (25, 49, "hex"), (50, 74, "random")]
    assert secrets.find_secrets(f"token={secret} {run}/{secret[:12]}", secret_ratio) == [(0, 30, "assign"), (31, 55, "hex")]


def test_samples_are_the_smallest_hashes(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    wanted = rows.orderBy(functions.xxhash64("doc_id")).limit(40)
    assert {r.doc_id for r in sample_ids(rows, "doc_id", 40).collect()} == {r.doc_id for r in wanted.collect()}
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    assert [tuple(r) for r in sample_labelled(rows, labels, "quality", 10).collect()] == [(1, 1)]


def test_quality_classifier_on_held_out_rows():
    draw = random.Random(2)

    def text(good):
        words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(60)]
        return " ".join(words) + "." if good else "!! ".join(words).upper()

    def views(labels):
        texts = [text(y) for y in labels]
        return texts, (np.array([cotraining.text_features(t) for t in texts]),
                       np.array([cotraining.metadata_features(t, "good" if y else "bad", "en") for t, y in zip(texts, labels)]))

    known, unknown = [i % 2 for i in range(60)], [i % 3 > 0 for i in range(60)]
    model = cotraining.co_train(views(known)[1], np.array(known, float), views(unknown)[1])
    fresh = [i % 2 for i in range(40)]
    scores = [model.score(t, "other", "en") for t in views(fresh)[0]]
    assert np.mean([(s > 0.5) == bool(y) for s, y in zip(scores, fresh)]) > 0.95
    assert 0 < model.score(None, None, None) < 1


def test_mixing_reaches_the_targets(spark):
    texts = ["the cat of house " * 20] * 30 + ["der hund und haus " * 20] * 10 + [None]
    rows = docs(spark, texts)
    labelled = spark.createDataFrame([(t, "en" if t.startswith("the") else "de") for t in texts[:40]], "text string, label string")
    mixed = mixing.mix_domains(rows, labelled, {"en": 0.5, "de": 0.5}).collect()
    total = {d: sum(r.tokens * r.rate for r in mixed if r.domain == d) for d in ("en", "de")}
    assert len(mixed) == 41 and total["de"] == pytest.approx(total["en"], rel=0.02) and min(r.rate for r in mixed) >= 0.99
    assert mixing.mix_domains(docs(spark, []), labelled, {"en": 1.0}).count() == 0


def test_small_domains_reach_their_targets(spark):
    targets = [0.55, 0.15, 0.15, 0.15]
    for small in (10.0, 1.0):
        tokens = [1000.0 - 3 * small, small, small, small]
        rows = [([float(i == j) for j in range(4)], t) for i, t in enumerate(tokens)] + [([0.5, 0.5, 0.0, 0.0], small)]
        members = spark.createDataFrame(rows, "posterior array<double>, tokens double")
        rated = members.withColumn("rate", mixing._rate(mixing.fit_steps(members, targets))).collect()
        have = np.array([[r.tokens * r.rate * p for p in r.posterior] for r in rated]).sum(0)
        assert (have / have.sum()).tolist() == pytest.approx(targets, rel=0.01)


def test_targets_out_of_reach_are_an_error(spark):
    for rows in ([([1.0, 0.0], 10.0)], [([0.9, 0.1], 10.0), ([0.8, 0.2], 10.0)]):
        with pytest.raises(ValueError, match="no rates reach"):
            mixing.fit_steps(spark.createDataFrame(rows, "posterior array<double>, tokens double"), [0.5, 0.5])
