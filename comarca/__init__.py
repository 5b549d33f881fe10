"""Spark ETL for regional statistics, from raw downloads to a validated star schema and reports."""

__version__ = "0.1.0"
