"""Marketplace price histories and daily stock bars on Apache Spark."""

__version__ = "0.1.0"
