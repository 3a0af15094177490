"""Preparing text corpora for language-model training.

Each module holds one operator over a table of texts, pages or vectors; the
named queries that run them on a folder of tables are in ``queries``.
"""
