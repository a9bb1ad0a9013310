"""Readers and writers for file directories, staged Parquet stores and result tables."""
