"""Structured Streaming loads: change logs and order lines applied as they arrive."""
