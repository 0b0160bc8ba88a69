"""Output sinks for full table overwrites and upserts."""
