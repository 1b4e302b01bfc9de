"""Operators for preparing large text corpora as language-model training data.

Each module holds one operator as functions on DataFrames; ``queries`` applies
them to whole tables.  Nothing else in the library imports this package.
"""
