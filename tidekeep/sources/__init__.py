"""Table naming, catalog resolution and the versioned table store."""
