"""Preparing text corpora for language-model training: filters, duplicates, tokens, mixing, archives.

Operators take DataFrames and return DataFrames; ``queries`` holds one job per
operator over the stored tables. Nothing outside this package imports it.
"""
