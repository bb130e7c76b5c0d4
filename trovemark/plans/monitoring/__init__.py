"""Monitoring for the daily runs: alarms, completeness and broker traffic."""
