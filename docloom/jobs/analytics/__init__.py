"""Bucket aggregations, metrics, hierarchy rollups and customer analytics."""
