"""Operators that prepare text, pages and vectors as training data.

Each module holds one operator with a general interface and a thin query over
the tables ``documents``, ``benchmark``, ``pages`` and ``embeddings``.  Nothing
else in the library imports this subpackage.
"""
