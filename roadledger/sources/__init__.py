"""Readers and writers for CSV deliveries, Parquet tables and published results."""
