"""Incremental ingestion of arriving rating files and running aggregates over them."""
