"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its operators take DataFrames and column names,
and ``jobs`` applies each of them to a directory of Parquet tables.
"""
