"""Preparing text and vectors for training language models: deduplication,
tokenization, packing, scoring, filtering, secret scans and search."""
