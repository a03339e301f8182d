"""Schema-agnostic operators for merges, versioning, keys, snapshots, validation and graphs."""
