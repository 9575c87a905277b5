"""Table writers: published snapshots and key-based upserts."""
