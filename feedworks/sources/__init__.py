"""Readers for CSV and Parquet files and for database tables."""
