"""Core audit jobs: committed lines, manual entries, their classification and the reports."""
