"""Domain-independent DataFrame operations."""
