"""Operators that turn a document collection into training data.

Each module holds one operator over a DataFrame of documents (``doc_id``,
``text`` and any other columns); ``queries`` applies them to a folder of
tables. Nothing else in the library depends on this subpackage.
"""
