"""Docloom denormalizes relational tables into nested serving documents, then validates, searches and maintains them."""

__version__ = "0.1.0"
