"""Inserts, updates, deletes, upserts and diffs on the order tables."""
