"""Readers and writers: delivered inputs, versioned Parquet tables, CSV text."""
