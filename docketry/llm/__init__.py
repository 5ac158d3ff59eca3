"""Operators that prepare text corpora for training language models. See README.md in this folder.

No other part of the library imports this package. It is the only one that runs Python on executors.
"""
