"""Declarative specs that compile to DataFrame plans: relationships, projections with lineage, and semantic models."""
