"""Operators that turn a corpus of documents into training data for language models.

They read ``doc_id`` and ``text`` (``vec_id`` and ``embedding`` for embeddings) and ignore all
other columns, regardless of name. The rest of the library does not depend on this package.
"""
