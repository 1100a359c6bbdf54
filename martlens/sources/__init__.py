"""Readers and writers: Parquet tables, delimited text, plain text, catalog tables."""
