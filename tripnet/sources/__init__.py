"""Readers and writers: parquet tables, trip CSV files, exports and event files."""
