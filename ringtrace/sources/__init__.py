"""Readers for link files, numeric graph files, the change feed and the Parquet warehouse."""
