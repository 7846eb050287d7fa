"""Structured Streaming jobs over the export and cancellation feeds."""
