"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames: counting and encoding tokens,
near-duplicate and repeated-line removal, quality rules, URL filters, packing,
binary token files, web archives and document fingerprints. ``jobs`` applies
them to stored tables.
"""
