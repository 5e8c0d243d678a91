"""Tables and aggregates maintained incrementally from the registry's change feed."""
