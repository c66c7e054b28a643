"""Operators for preparing text corpora: language, duplicates, mixing, tokens, archives.

Nothing else in the library imports this package.
"""
