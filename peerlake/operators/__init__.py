"""Domain-agnostic relational operators that handle data skew."""
