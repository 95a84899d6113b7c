"""Domain-agnostic DataFrame operators. Each stays distributed under key skew."""
