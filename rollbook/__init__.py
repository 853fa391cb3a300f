"""Institutional research and regulatory reporting on Apache Spark."""

__version__ = "0.1.0"
