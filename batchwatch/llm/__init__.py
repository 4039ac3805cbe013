"""Preparing text, embeddings and web pages as training data for language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a data folder.  Nothing else in the package imports this one.
"""
