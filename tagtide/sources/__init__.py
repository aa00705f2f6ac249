"""Readers for JSON dumps, stop-list files and Parquet tables."""
