"""Jobs that validate and load bulk files."""
