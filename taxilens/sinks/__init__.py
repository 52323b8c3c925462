"""Parquet writers and file counts of written datasets."""
