"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (a ``doc_id`` and a
``text`` column by default) and the job that applies it to a stored table.
"""
