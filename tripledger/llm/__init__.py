"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. It requires the ``llm`` extra, and Python on
the executors.
"""
