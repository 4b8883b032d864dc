"""Domain-independent DataFrame operators. All of them tolerate key skew."""
