"""Readers and writers for Parquet tables, CSV files, maintained tables and scratch storage."""
