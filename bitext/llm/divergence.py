"""Quality rules that compare a document's histograms with its language's.

Two histograms describe a document: how its characters divide among classes,
and how often each of the language's common words occurs. Text that is far
from its language in either, by Jensen-Shannon distance, is not ordinary
prose: shouting, symbol runs, link lists, word salad, the wrong language.

The references are learned from documents known to be good. A common word
makes up at least a given share of its language's words, so there are at most
1 / share of them. Every language with words has a reference; the fewer words
it comes from, the further a text may be from it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bitext.operators.common import materialize, maybe_broadcast

# Most references that are broadcast; each takes a few kilobytes at most.
MAX_BROADCAST_LANGUAGES = 20_000
SPACES = r"[\x20\x09-\x0D]+"
# Everything outside a class, so that what remains after its removal is counted.
CLASSES = {"upper": r"[^\p{Lu}]++", "digits": r"[^\p{N}]++", "stops": r"[^.,;:?'\"()\-]++", "symbols": r"[^#*$%&|<>]++"}


def _bind(value: Column, body) -> Column:
    """body(value), with the value computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(hashes: Column, window: int = 3) -> Column:
    """How many words lie in a window of `window` words that the text holds at
    least twice, from the windows' 64-bit hashes in order.

    Sorting brings equal windows together. The sorted places of the repeated
    ones are then summed up without counting an overlap twice.
    """
    def places(ordered: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(x["hash"] == F.get(ordered, i)["hash"], F.lit(False))

        again = F.filter(ordered, lambda x, i: same(x, i + 1) | same(x, i - 1))
        return F.sort_array(F.transform(again, lambda x: x["at"]))

    numbered = F.arrays_zip(hashes.alias("hash"), F.sequence(F.lit(1), F.size(hashes)).alias("at"))
    return F.aggregate(
        _bind(F.sort_array(numbered), places), F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda acc, at: F.struct((acc["total"] + window - F.greatest(F.lit(0), acc["end"] - at)).alias("total"),
                                 (at + window).alias("end")),
        lambda acc: acc["total"])


def words_of(docs: DataFrame, text_col: str, lang_col: str, *kept: Column) -> DataFrame:
    """Columns lang, text and words, after `kept`; null texts and languages are empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return (docs.select(*kept, F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"), text.alias("text"))
            .withColumn("words", F.array_remove(F.split("text", SPACES), "")))


def _class_counts(rows: DataFrame) -> DataFrame:
    """Add word_chars (characters in words) and class_counts, in the order of CLASSES."""
    # Lower-case letters are most of a text; the classes are counted in what is left without them.
    rows = rows.withColumn("word_chars", F.length(F.array_join("words", "")))
    rows = rows.withColumn("marks", F.regexp_replace("text", r"[\p{Ll} ]++", ""))
    return rows.withColumn("class_counts", F.array(*[F.length(F.regexp_replace("marks", gone, "")).cast("double")
                                                     for gone in CLASSES.values()])).drop("marks")


def text_measures(rows: DataFrame) -> DataFrame:
    """The counts of the plain rules for rows that words_of() has made."""
    rows = rows.withColumn("hashes", F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    repeated = F.size(F.array_distinct("hashes")) < F.size("hashes")
    symbols = list(CLASSES).index("symbols")
    return _class_counts(rows).select(
        *[c for c in rows.columns if c not in ("hashes", "text")], "class_counts",
        F.size("words").cast("long").alias("n_words"), F.col("word_chars").cast("long").alias("word_chars"),
        F.col("class_counts")[symbols].cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.when(repeated, _repeat_words(F.col("hashes"))).otherwise(0).cast("long").alias("n_repeat_words"))


def _shares(counts: Column, total: Column) -> Column:
    """The counts, and what they leave of the total, as shares of it."""
    shares = F.transform(counts, lambda x: x / F.greatest(total, F.lit(1)))
    return _bind(shares, lambda given: F.concat(given, F.array(F.greatest(
        F.lit(0.0), 1 - F.aggregate(given, F.lit(0.0), lambda a, x: a + x)))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, so from 0 to 1) of two arrays of shares."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def sampling_distance(n_words: Column, reference_words: Column, n_common: Column, deviations: float = 4.0) -> Column:
    """The distance that a text of `n_words` words stays under from a reference
    made of `reference_words` words of the same language, but for chance
    beyond so many standard deviations.

    The squared distance of two samples is close to a chi-squared variable,
    with one degree of freedom for each common word, times the sum of their
    inverse sizes over 8 ln(2).
    """
    noise = (1 / F.greatest(n_words, F.lit(1)) + 1 / reference_words) / (8 * math.log(2))
    return F.sqrt((n_common + deviations * F.sqrt(2 * n_common)) * noise)


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                        word_share: float = 0.01, min_times: int = 5) -> DataFrame:
    """For each language of `docs` that has words: how many, its common words,
    at most 1 / word_share, their shares followed by that of all other words,
    and the shares of its character classes. A word seen less than `min_times`
    times counts as one of the others, as its share is mostly chance.
    """
    rows = _class_counts(words_of(docs, text_col, lang_col))
    sizes = rows.groupBy("lang").agg(
        F.sum(F.size("words")).cast("double").alias("n"), F.sum("word_chars").cast("double").alias("chars"),
        F.array(*[F.sum(F.col("class_counts")[i]) for i in range(len(CLASSES))]).alias("class_counts"))
    sizes = materialize(sizes.where("n > 0"))
    few = maybe_broadcast(sizes, sizes.count(), MAX_BROADCAST_LANGUAGES)
    words = rows.select("lang", F.explode("words").alias("word")).groupBy("lang", "word").agg(
        F.count(F.lit(1)).alias("times"))
    common = (words.join(few, "lang")
              .where((F.col("times") >= word_share * F.col("n")) & (F.col("times") >= min_times))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct(
                  "word", F.col("times").cast("double").alias("times")))).alias("common")))
    return sizes.join(common, "lang", "left").select(
        "lang", F.col("n").alias("reference_words"), F.coalesce("common.word", F.array().cast("array<string>")).alias("common_words"),
        _shares(F.coalesce("common.times", F.array().cast("array<double>")), F.col("n")).alias("word_shares"),
        _shares(F.col("class_counts"), F.col("chars")).alias("class_shares"))


def quality_rules(docs: DataFrame, references: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", min_words: int = 50, max_repeated_pct: int = 50,
                  max_class_distance: float = 0.2, max_word_distance: float = 0.2) -> DataFrame:
    """One row per document: its counts, whether the plain rules fail it, its
    distances from its language, and whether it is kept.

    The plain rules fail a document of fewer than `min_words` words, or with
    more than `max_repeated_pct` percent of them in repeated windows of three.
    Of the others, one is rejected if its character classes are further than
    `max_class_distance` from the language's, or if its common words are
    further than `max_word_distance` and further than chance takes a text of
    its length. Languages without a reference are judged by the plain rules
    alone; their distances are null.

    Null texts count as empty, null languages as the language ''. Repeated
    rows stay. Other columns are ignored; an empty table gives an empty result.
    `references` is the table that language_references() returns.
    """
    rows = text_measures(words_of(docs, text_col, lang_col, F.col(id_col).alias("doc_id")))
    rows = rows.join(maybe_broadcast(references, references.count(), MAX_BROADCAST_LANGUAGES), "lang", "left")
    counts = F.transform("common_words", lambda word: (
        F.col("n_words") - F.size(F.array_remove("words", word))).cast("double"))
    rows = rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        js_distance(_shares(F.col("class_counts"), F.col("word_chars")), F.col("class_shares")).alias("class_distance"),
        js_distance(_shares(counts, F.col("n_words")), F.col("word_shares")).alias("word_distance"),
        sampling_distance(F.col("n_words"), F.col("reference_words"), F.size("common_words")).alias("by_chance"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_pct * F.col("n_words"))
    far = (F.col("class_distance") > max_class_distance) | (
        F.col("word_distance") > F.greatest(F.lit(max_word_distance), F.col("by_chance")))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"),
        "class_distance", "word_distance")
