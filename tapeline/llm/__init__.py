"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns, except ``chat``, which
takes an event log. ``jobs`` applies the operators to the tables in a data folder.
"""
