"""Sales warehouse jobs: import, flat view and reconciliation."""
