"""Operators that turn a raw corpus into training data for language models.

Each module implements one operator as DataFrame transformations; ``queries`` applies them
to stored tables. Nothing else in the library imports this package.
"""
