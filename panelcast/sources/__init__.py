"""Readers and writers for Parquet tables, CSV exports, the operational database and persisted tables."""
