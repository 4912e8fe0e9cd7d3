"""Readers and writers of pair files, aligned files and stage outputs."""
