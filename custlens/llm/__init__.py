"""Operators that prepare text, web pages and embeddings as training data.

Nothing else in the library imports this package.
"""
