"""Preparation of text corpora for training language models.

One module per operator; ``jobs`` applies each of them to stored tables.
Nothing else in the library imports this package.
"""
