"""Operators that prepare text corpora for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, an
operator preserves all other columns, and the columns it adds overwrite any of the same name.
"""
