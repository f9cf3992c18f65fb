"""Document search: boolean predicates, full-text queries, date math, scoring and saved requests."""
