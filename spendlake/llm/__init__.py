"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
corpus tables ``documents``, ``benchmark``, ``embeddings`` and ``pages``.
Nothing else in the library imports this subpackage.
"""
