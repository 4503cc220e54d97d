"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents (``doc_id``, ``text`` and any other
columns) or pages; :mod:`chirpstream.llm.queries` applies them to a folder of Parquet tables.
"""
