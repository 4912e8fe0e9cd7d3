"""The operators applied to whole tables, with production parameters.

Each job takes a session and the folder that holds the tables, and returns
one row per document, page or conversation. Digests of long values stand in
for the values themselves where a result is meant for comparison.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.llm import (bpe, chat, codebooks, cotraining, divergence, exact, mixing, secrets, simhash, token_counts, topk,
                        urls, whitening)
from bitext.llm.labelled import sample_labelled
from bitext.llm.vectors import integer_vectors
from bitext.operators.common import count_small, materialize, maybe_broadcast

MAX_TOKENS = 1024
# Shares of the mixed corpus' words by language.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file; the folder defaults to TOKENIZER_DIR. Files hold a few megabytes."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds keys, tokens, passwords or other random strings."""
    docs = table(spark, data_dir, "documents")
    words = secrets.ordinary_samples(docs) + secrets.names_in_code()
    ordinary = words + secrets.identifier_samples(words, 40_000)
    samples = [(x, False) for x in ordinary] + [(x, True) for x in secrets.random_samples(20_000)]
    found = secrets.scan_secrets(docs, secrets.train(samples))

    def spans(rows: Column) -> Column:
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    return found.select("doc_id", count(secrets.ASSIGN).alias("n_assign"), count(secrets.ACCESS).alias("n_access"),
                        count(secrets.HEX).alias("n_hex"), F.sha2(spans(known), 256).alias("base_sha256"),
                        spans(F.col("secrets")).alias("spans"))


def labelled_languages(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """The language of labelled documents, as their domain."""
    known = sample_labelled(docs.select("doc_id", "text", "lang"), labels, "quality", max_rows)
    return known.select("text", F.col("lang").alias("label"))


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to take each document so that the languages reach their target shares."""
    docs = table(spark, data_dir, "documents")
    return mixing.mix_domains(docs, labelled_languages(docs, table(spark, data_dir, "labels")), LANGUAGE_TARGETS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    return cotraining.score_quality(docs, cotraining.train_quality_model(docs, table(spark, data_dir, "labels")))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which one stays of those with its text."""
    return exact.exact_duplicates(table(spark, data_dir, "documents"), keep="largest")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from its language and the verdict for each document."""
    docs = table(spark, data_dir, "documents")
    good, n = count_small(table(spark, data_dir, "labels").where("quality = 1").select("doc_id"))
    known = docs.select("doc_id", "text", "lang").join(maybe_broadcast(good, n), "doc_id", "left_semi")
    return divergence.quality_rules(docs, materialize(divergence.language_references(known)))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tokens, encoded and decoded again."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.round_trip_documents(docs, vocabulary("word_bpe_49k.json"))
    return decoded.select("doc_id", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's exact token count, and how much of it fits into the limit."""
    counted = token_counts.prefix_token_counts(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    n = F.coalesce(F.get("prefix_counts", F.size("prefix_counts") - 1), F.lit(0)).cast("long")
    fits = F.when(n <= MAX_TOKENS, F.size("prefix_counts")).otherwise(token_counts.chars_within(F.col("prefix_counts"), MAX_TOKENS))
    return counted.select("doc_id", "n_bytes", n.alias("n_tokens"), (n > MAX_TOKENS).alias("over_limit"),
                          fits.cast("long").alias("chars_within_limit"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what reads back from the output."""
    read = chat.read_conversations(chat.format_conversations(chat.message_events(conversations)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return urls.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the 16 largest principal components, in standard deviations."""
    rows, length = integer_vectors(table(spark, data_dir, "embeddings"), 64)
    offset = 1_000_000
    rows = rows.select("vec_id", F.transform("x", lambda c: c + offset).alias("x"))
    model = whitening.fit_whitening(rows, length)
    # Long arithmetic is exact, and fails rather than wraps around where 64 bits don't suffice.
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<bigint>")
    parts = F.zip_with("x", sums, lambda x, s: (x * F.lit(model.n) - s) * (x * F.lit(model.n) - s))
    deviation = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total + part)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    found = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(whitening.whitened(F.col("x"), model)).alias("at", "whitened"))
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as four bytes, with the error of its code and that of its label's rows."""
    rows, length = integer_vectors(table(spark, data_dir, "embeddings"), 1024)
    books = codebooks.fit_codebooks(rows, length)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = materialize(rows.select("vec_id", "label", codebooks.encode(F.col("x"), length, books).alias("coded"))
                        .select("vec_id", "label", "coded.*"))
    labels, n = count_small(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(maybe_broadcast(labels, n), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for one row in fifty."""
    rows, length = integer_vectors(table(spark, data_dir, "embeddings"), 256)
    return topk.exact_top_k(rows, length, F.col("vec_id") % 50 == 0)
