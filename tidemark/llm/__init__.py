"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors
and the job that applies it to its table. Nothing else in the package
imports this one.
"""
