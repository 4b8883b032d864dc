"""Change data capture: publish source rows with a timestamp later than the saved cursor."""
