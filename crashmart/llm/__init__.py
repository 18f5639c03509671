"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. IDs may be duplicated or
null, and extra columns are allowed. Nothing else in the library depends on this package.
"""
