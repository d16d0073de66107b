"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrames to DataFrames. ``jobs`` applies
them to a folder of tables. Nothing outside this package imports it.
"""
