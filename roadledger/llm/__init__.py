"""Operators that turn a crawled corpus into training data for language models.

See README.md in this directory for the operators and their shared conventions.
"""
