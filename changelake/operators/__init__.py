"""Domain-independent DataFrame operators, all designed to handle key skew."""
