"""Data lake layers: Silver and Gold builds and refreshes, and Bronze maintenance."""
