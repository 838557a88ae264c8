"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents or vectors; nothing
else in the library imports this subpackage. ``queries`` applies every
operation to the tables of a data folder.
"""
