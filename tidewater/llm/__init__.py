"""Operators for preparing text corpora for language-model training.

Each module holds one operator that works on DataFrames of documents or pages,
and a function of ``(spark, folder)`` that applies it to a stored table.
Nothing else in the library imports this package.
"""
