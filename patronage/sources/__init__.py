"""Sources, sinks and the catalog: files, relational and item snapshots, crawler."""
