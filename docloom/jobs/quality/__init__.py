"""Data quality jobs: constraint checks, reconciliation, profiling and lineage."""
