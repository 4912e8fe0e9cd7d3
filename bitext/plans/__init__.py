"""Whole jobs over a folder of corpus tables, one function per job."""
