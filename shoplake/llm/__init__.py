"""Operators that turn a text corpus into training data for language models.

They take a DataFrame with ``doc_id`` (an integer) and ``text``. Nothing else in the library imports this package.
"""
