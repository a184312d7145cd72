"""Readers and writers: Parquet tables, CSV and JSON files, databases and a hosted language model."""
