"""Spark jobs that load, maintain and analyse police reports and postal statistics."""

__version__ = "0.1.0"
