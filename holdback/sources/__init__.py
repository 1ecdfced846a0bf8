"""Readers and writers for CSV exports, Parquet tables, stored tables and saved models."""
