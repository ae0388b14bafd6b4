"""Preparation of text corpora for language-model training: deduplication, archives, extraction, scoring, mixing, packing."""
