"""Sketch-based estimates and reproducible samples for manual audits."""
