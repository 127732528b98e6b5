"""End-to-end jobs that write staging, error, audit and import tables."""
