"""Spark jobs that compute monthly metrics for websites local to a country."""

__version__ = "0.1.0"
