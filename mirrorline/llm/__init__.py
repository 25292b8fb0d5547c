"""Preparing text corpora for language-model training: encoding, filters, duplicates, fixity.

Each module holds one operator over a table of documents (or web records) and the job that
applies it to a folder of tables. Nothing else in the library imports this package.
"""
