"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` binds them to a
folder of tables. Nothing else in the library imports this subpackage.
"""
