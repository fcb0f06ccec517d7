"""Operators that turn raw web pages, documents and chats into training data for language models.

Nothing else in the library imports this package. ``plans`` applies each operator to a directory of
tables, and ``corpus_pipeline.py`` in the repository root chains five of them.
"""
