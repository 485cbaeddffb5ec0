"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a corpus.  Nothing outside this package imports it.
"""
