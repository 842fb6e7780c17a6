"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames.  Texts are read whole,
a null text counts as an empty one, and extra columns pass through untouched.
"""
