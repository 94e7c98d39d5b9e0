"""Spark jobs that score, store, warehouse and monitor blood-test results."""

__version__ = "0.1.0"
