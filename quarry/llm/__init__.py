"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages): packing,
repeated passages, language identification, benchmark overlap, main-text extraction,
repeated lines, near-duplicates, quality rules, a quality classifier and binary token files.
"""
