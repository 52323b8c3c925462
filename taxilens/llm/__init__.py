"""Operators for text corpora: deduplication, quality, language, contamination, secrets, licences, packing."""
