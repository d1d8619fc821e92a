"""Identity resolution: link accounts and student ids that belong to the same person."""
