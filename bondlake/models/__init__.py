"""Spark ML models for assessing incoming quotes."""
