"""Models that predict, explain or forecast late entries."""
