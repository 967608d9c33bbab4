"""Read-only data quality checks for the landing directory, the staged feed and the warehouse."""
