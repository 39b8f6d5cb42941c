"""Preparing text corpora for language-model training.

Each module is one operation on a table of documents (or of URLs), written as
Spark jobs; ``queries`` applies them to a folder of tables.
"""
