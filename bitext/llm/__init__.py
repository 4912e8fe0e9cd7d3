"""Operators that prepare language-model training data from raw documents,
web pages and conversations, and the jobs that apply them to whole tables."""
