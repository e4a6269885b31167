"""Operators that prepare text for training language models.

Each module holds one operator as a DataFrame transformation, and the query
that applies it to its whole table.
"""
