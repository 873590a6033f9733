"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface on DataFrames, and the query that
applies it to the stored tables (`documents`, `labels`, `benchmark`, `conversations`,
`pages`).
"""
