"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or of URLs or web
records); ``queries`` applies them to the tables of a folder.
"""
