"""Ingest published quote files into the source tables or Bronze, and export quotes to files."""
