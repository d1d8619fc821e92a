"""Data quality checks on the source data and the audit's assumptions."""
