"""Readers and writers for Parquet datasets, databases, delimited extracts and import files."""
