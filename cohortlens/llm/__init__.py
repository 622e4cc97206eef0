"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames of documents; ``jobs`` applies
them to a folder of tables.
"""
