"""Spark SQL expression builders and column naming utilities."""
