"""Preparing text corpora for language-model training: identification, deduplication, scoring, mixing, packing."""
