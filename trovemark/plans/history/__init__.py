"""Maintenance and change detection for the snapshot history."""
