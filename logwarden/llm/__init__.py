"""Preparing text corpora for training language models: dedup, filtering, mixing, sharding.

Each module holds one operator (``DataFrame -> DataFrame``) and the query that applies it to
the ``documents`` table of a data folder. Nothing else in the library imports this package.
"""
