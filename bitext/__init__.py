"""Spark-native preparation and analysis of parallel text corpora.

The package works on tables of sentence pairs, each pair a sentence in some
language and its English translation. Every operator is a plain function over
Spark Columns or DataFrames; the caller owns the SparkSession.

Layout:
    functions/  Column -> Column building blocks (cleaning, ids, rules, tokens).
    operators/  DataFrame -> DataFrame steps (prepare, stats, sampling, ...).
    sources/    readers and writers of text files and stage outputs.
    plans/      whole jobs over a folder of tables, one function per job.
    streaming/  the incremental (Structured Streaming) forms of some jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
