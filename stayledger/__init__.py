"""Spark jobs that maintain a short-term rental registry and reconcile it with public records."""

__version__ = "0.1.0"
