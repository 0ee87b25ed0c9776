"""Customer identity resolution: record history, conflicts, and duplicates that do not share a key."""
