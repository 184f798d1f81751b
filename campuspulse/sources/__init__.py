"""Scans, file inputs and sinks: the only modules that touch storage."""
