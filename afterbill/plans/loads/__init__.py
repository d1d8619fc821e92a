"""Jobs that load semi-structured input (manually maintained files, archived reports, JSON text) into typed tables."""
