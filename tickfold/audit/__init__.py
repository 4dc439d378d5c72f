"""Read-only data quality checks and source-to-target reconciliation."""
