"""Corpus preparation for language-model training: cleaning, deduplication, scoring, tokens.

Each module holds one operator that takes DataFrames, and a query of (spark, tables_dir) that
applies it to a whole table. Operators read the columns they name, by exact name, and ignore or
pass on all others.
"""
