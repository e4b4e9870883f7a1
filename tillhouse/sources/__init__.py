"""Data sources and sinks: Parquet folders, incoming CSV files and relational databases."""
