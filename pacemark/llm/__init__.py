"""Operators that prepare a text corpus for training language models.

They take DataFrames with the columns ``doc_id``, ``text`` and ``source`` for documents, ``vec_id`` and
``embedding`` for vectors, and ``page_id``, ``url`` and ``html`` for web pages. Ids are integers. Extra
columns may have any name and never affect a result. ``jobs`` runs each operator on a directory of tables.

Nothing else in the library depends on this subpackage.
"""
