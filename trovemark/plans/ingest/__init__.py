"""Ingest events into the history tables and report on records that were not loaded."""
