"""Data sources and sinks: tables, files, snapshots and provider responses."""
