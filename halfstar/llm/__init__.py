"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface over DataFrames, and the
jobs of :mod:`halfstar.llm.jobs` apply them to the corpus tables ``documents``,
``pages``, ``benchmark``, ``labels`` and ``embeddings``.
"""
