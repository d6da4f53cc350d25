"""Readers and writers: Parquet tables, JSON article dumps, term lists, metrics, reusable tables."""
