"""Preparing text corpora for language-model training, as Spark jobs.

Every module holds one operator over a table of documents (or conversations)
and, beside it, the query that applies the operator to the whole table.
Nothing else in the library imports this package.
"""
