"""Data sinks. Writes are atomic and never overwrite an existing path."""
