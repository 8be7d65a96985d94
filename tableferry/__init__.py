"""Assess a fleet of MySQL databases and migrate their tables with Apache Spark."""

__version__ = "0.1.0"
