"""The ETL pipeline: extract, transform, dimension and fact loads, and orchestration."""
