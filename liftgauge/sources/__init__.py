"""Readers and writers: Parquet tables, CSV files, output folders and atomic commits."""
