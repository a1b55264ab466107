"""Spark analytics for a catalog of rated shows and the underlying watch lists."""

__version__ = "0.1.0"
