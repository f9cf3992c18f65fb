"""Jobs that evaluate saved search and analytics requests."""
