"""Readers and writers for Parquet directories, the warehouse, databases and CSV."""
