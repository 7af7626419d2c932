"""Readers for the raw sources, either Parquet tables or delivered text files."""
