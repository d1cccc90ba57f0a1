"""Data sources and sinks: CSV, JSON Lines, Parquet tables and message topics."""
