"""Data sources and sinks: readers, writers, table schemas and persisted state."""
