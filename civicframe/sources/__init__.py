"""Readers and writers: raw tables, delimited text landing, Parquet exports."""
