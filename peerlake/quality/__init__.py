"""Data quality checks for the data model's constraints, which Parquet does not enforce."""
