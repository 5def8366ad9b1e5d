"""Data quality checks for exported and migrated data. Checks report violations as rows and never modify or drop data."""
