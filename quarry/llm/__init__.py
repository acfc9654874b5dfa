"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (any table with an id and a text
column) and the query that runs it over the ``documents`` or ``pages`` table of a folder.
"""
