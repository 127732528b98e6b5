"""Structured Streaming jobs driven by the file-arrival log."""
