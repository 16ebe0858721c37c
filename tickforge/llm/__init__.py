"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents or vectors; ``jobs``
applies them to the tables ``documents``, ``labels`` and ``embeddings`` of a folder.
"""
