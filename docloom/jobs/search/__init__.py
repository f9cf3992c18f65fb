"""Search jobs over order documents and products."""
