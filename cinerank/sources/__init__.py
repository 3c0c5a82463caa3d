"""Readers and writers: raw files, line tables, staged CSV and Parquet, the content-model store."""
