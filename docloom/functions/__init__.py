"""Column functions for text analysis, strings, numbers, dates, conversions, JSON, XML and SQL dialects."""
