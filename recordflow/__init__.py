"""Ingest, validate, index and monitor film records with PySpark."""

__version__ = "0.1.0"
