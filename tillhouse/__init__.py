"""A retail sales warehouse on Spark: CSV ingestion, landing table, star schema and marts."""
