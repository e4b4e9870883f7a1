"""Data quality checks for input files, the landing table and the stored star schema."""
