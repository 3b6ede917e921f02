"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; :mod:`jobs` applies
them to the stored tables ``documents``, ``pages``, ``embeddings``,
``benchmark``, ``labels`` and ``conversations``.
"""
