"""Jobs that extract source tables to storage."""
