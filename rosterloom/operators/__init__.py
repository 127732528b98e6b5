"""DataFrame-to-DataFrame operators over sheet rows, staging and the logs."""
