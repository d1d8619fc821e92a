"""Output storage: scratch tables, CSV reports and incrementally updated tables.

Existing output is never overwritten or deleted. Each new version is written alongside the previous one
and published atomically, so a job can be stopped safely at any time.
"""
