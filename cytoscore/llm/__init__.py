"""Prepare text corpora for training language models.

Each module implements one DataFrame operator; see README.md in this directory for details. Nothing
else in the library depends on this package.
"""
