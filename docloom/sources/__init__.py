"""Readers and writers for stored tables, scratch storage, databases, and delimited, staged and bulk files."""
