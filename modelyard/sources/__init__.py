"""Data sources and sinks: Parquet tables, CSV files, JSON request bodies and synthetic data."""
