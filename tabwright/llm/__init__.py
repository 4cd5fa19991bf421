"""Preparation of large text corpora for language-model training.

Each module holds one operator over DataFrames of texts, with a general interface, and the query
that applies it to a folder of tables.
"""
