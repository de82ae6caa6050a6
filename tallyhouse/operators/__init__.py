"""Domain-agnostic DataFrame operators that maintain parallelism under key skew."""
