"""Operators that prepare text and vectors for training language models.

Each module is one operator with a general interface; ``queries`` applies them to the
``documents`` and ``embeddings`` tables. Nothing else in the library imports this package.
"""
