"""State histories, as-of lookups and event timelines."""
