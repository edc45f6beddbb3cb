"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` and a string ``text`` (an id and a ``url`` for the
URL filter) and reads only its documented columns, so other columns may have any name. Nothing else
in the library depends on this package.
"""
