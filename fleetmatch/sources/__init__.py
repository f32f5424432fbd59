"""Readers and writers: Parquet tables, uploaded JSON documents, CSV and JSON sinks."""
