"""Reelrank: PySpark data pipelines for a movie recommendation site."""

__version__ = "0.1.0"
