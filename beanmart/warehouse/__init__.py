"""Table storage: versioned Parquet directories with atomic commits and export support."""
