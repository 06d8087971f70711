"""Readers and writers: parquet tables, delimited text and packet captures."""
