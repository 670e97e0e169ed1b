"""Writers of the published tables and of intermediate JSON-lines files."""
