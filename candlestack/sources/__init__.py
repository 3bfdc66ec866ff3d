"""Readers: the Parquet tables, arrived CSV text, and CSV bar files."""
