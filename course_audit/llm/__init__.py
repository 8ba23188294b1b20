"""Operators that prepare a text corpus for training language models.

They take and return DataFrames, and `queries` applies each to a folder of Parquet tables. Nothing
else in the library depends on this package. Unlike the audits, most of these operators run Python
on the executors, so the `llm` extra must be installed there.
"""
