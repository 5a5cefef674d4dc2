"""Operators that turn a publisher's pages, documents and conversations into training data for language models.

Document operators read the ``doc_id`` (integer) and ``text`` columns. Other columns never affect the result,
regardless of their names. An output column overwrites any input column with the same name.
"""
