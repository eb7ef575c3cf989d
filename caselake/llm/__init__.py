"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents, web pages, conversations or
vectors; ``queries`` applies each of them, with production settings, to a folder of tables.
"""
