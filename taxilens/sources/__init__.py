"""Readers for trips (Parquet), zones (CSV or Parquet), file listings and table folders."""
