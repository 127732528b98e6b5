"""Column-level building blocks: cell values, header names, dates and keys."""
