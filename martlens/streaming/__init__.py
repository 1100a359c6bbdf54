"""Structured Streaming ingest of landed sample-row batches into Parquet targets."""
