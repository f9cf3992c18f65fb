"""Filters, joins and subqueries on the order tables."""
