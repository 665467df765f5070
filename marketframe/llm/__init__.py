"""Corpus preparation for language-model training: filters, deduplication, scans and tokenization.

Every module holds one operator with a general interface over DataFrames, and a thin
query of ``(spark, tables_dir)`` that applies it to the whole stored table.
"""
