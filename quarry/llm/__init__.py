"""Corpus preparation for language-model training: tokenisation, packing, filtering,
near-duplicate grouping, scoring, vector search and token files."""
