"""Operators that turn a document corpus into language-model training data.

Each module holds one operator on DataFrames of documents (``doc_id`` and
``text``, any further columns are carried along) and one job
``(spark, folder) -> DataFrame`` that applies it to the tables of a folder.
"""
