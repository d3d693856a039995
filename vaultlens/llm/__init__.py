"""Preparation of text corpora for language-model training: quality, duplicates, mixing, tokens."""
