"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a ``documents`` table and the query that applies it with
production settings. Nothing else in the library imports this package.
"""
