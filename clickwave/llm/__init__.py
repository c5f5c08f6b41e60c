"""Operators that prepare text, web archives and vectors for training language models.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the ``documents``, ``pages`` and ``embeddings`` tables.
"""
