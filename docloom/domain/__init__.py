"""Declarative wholesale data model: table schemas, relationships, projections, rules and file layouts."""
