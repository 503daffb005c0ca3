"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general function over DataFrames, and the
thin query that applies it to a folder of tables.
"""
