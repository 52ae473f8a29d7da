"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns) or web pages; ``queries`` applies the operators to
the tables of one folder.
"""
