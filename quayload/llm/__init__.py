"""Operators that turn a corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` (an integer) and ``text`` columns. All operators treat null text as empty.
"""
