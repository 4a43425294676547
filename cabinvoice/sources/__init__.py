"""Readers and writers for CSV deliveries, Parquet directories, catalog tables and databases."""
