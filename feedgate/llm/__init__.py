"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with a ``doc_id`` (bigint) and a ``text`` (string). An operator that adds columns
overwrites input columns with the same names and passes all others through. Nothing else in feedgate
imports this package.
"""
