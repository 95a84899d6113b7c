"""Readers and writers for raw inputs, delimited extracts, Parquet tables and scratch storage."""
