"""Data I/O: table definitions, events, sinks and external services."""
