"""Structured Streaming jobs that keep punch totals current as records arrive."""
