"""Jobs that clean and derive columns with scalar functions."""
