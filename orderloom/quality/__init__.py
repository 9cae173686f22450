"""Read-only data quality checks for feeds, stored tables and logs."""
