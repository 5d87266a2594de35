"""Readers and writers for Parquet tables, CSV directories, incoming files and shared storage."""
