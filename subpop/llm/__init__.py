"""Prepare text corpora for language-model training.

Operators accept any DataFrame with the required columns. Operators that add columns preserve the
input columns, overwriting any with the same name. Memory per task is proportional to a fixed chunk
size or the longest single text, whichever is larger. Nothing else in ``subpop`` imports this package.
"""
