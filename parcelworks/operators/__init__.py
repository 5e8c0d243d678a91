"""Domain-agnostic DataFrame operators that tolerate heavy data skew."""
