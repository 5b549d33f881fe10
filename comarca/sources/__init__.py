"""Readers and writers: downloads, CSV, workbooks, Parquet tables and SQL databases."""
