"""Spark jobs that import, clean, report on and model restaurant marketplace listings."""

__version__ = "0.1.0"
