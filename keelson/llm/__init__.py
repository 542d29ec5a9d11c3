"""Operators that prepare text, pages and vectors for language-model training.

Each module holds one operator with a DataFrame interface; ``jobs`` applies
them to the tables of a folder with production parameters.
"""
