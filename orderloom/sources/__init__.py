"""Readers and writers for Parquet tables, CSV feeds and text reports."""
