"""Skerry: warehouse loads, reports, message streams and classifiers as PySpark jobs."""

__version__ = "0.1.0"
