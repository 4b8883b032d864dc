"""Data quality checks for messages, Bronze and Silver.

They detect malformed, missing, late, suspect and inconsistent records.
"""
