"""Operators for preparing language-model training text, each a Spark job over a table of documents.

``words`` and ``shared_files`` are helpers used inside tasks; every other module is one operator with
the query that applies it to a folder of tables.
"""
