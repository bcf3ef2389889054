"""Operators that turn a raw text corpus into training data for language models.

Per-document operators are column functions, so they never affect other columns, regardless of their names.
Operators that require a join take and return DataFrames. Nothing else in the library imports this package.
"""
