"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames: scoring, deduplication, mixing,
tokenization, sharding, archives, URL lists and vector search.  Nothing else
in the library imports this package.
"""
