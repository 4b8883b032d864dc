"""A Spark lakehouse for daily bond quotes: files, source tables, topics, Bronze, Silver, Gold."""

__version__ = "0.1.0"
