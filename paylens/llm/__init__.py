"""Preparing text corpora for training: quality, extraction, duplicates,
archives, packing, contamination and personal data."""
