"""Preparing text corpora for language-model training: quality, language and toxicity filters,
exact and near duplicates, benchmark leaks, secrets, tokenization and web-page extraction.

Every module holds one operator that takes and returns DataFrames; ``reports`` applies them to
the tables of a data folder.
"""
