"""Operators that prepare text corpora for training language models.

Each module holds one operator, which takes a DataFrame and column names, and
the job that applies it to the ``documents`` or ``pages`` table of a folder.
"""
