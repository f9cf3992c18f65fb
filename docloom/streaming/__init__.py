"""Incremental maintenance of tables, documents and aggregates from a change stream."""
