"""Data sources: the billing tables, the allow-list and previous reports."""
