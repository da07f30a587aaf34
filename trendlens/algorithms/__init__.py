"""Domain-independent DataFrame algorithms that handle data skew."""
