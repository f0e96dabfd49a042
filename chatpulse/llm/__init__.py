"""Corpus preparation for language-model training: filtering, de-duplication, search, archives, tokens.

Each module holds one operator.  Operators take DataFrames with the columns
they name, ignore every other column, and return only their own columns, so
extra columns never clash with theirs.
"""
