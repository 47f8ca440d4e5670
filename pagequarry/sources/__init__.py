"""Readers and writers for schema-validated Parquet tables, folders of raw files, and atomically published tables."""
