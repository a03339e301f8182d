"""Shutterhouse: feed import, dimensional warehouse and reports for a media library, on PySpark."""

__version__ = "0.1.0"
