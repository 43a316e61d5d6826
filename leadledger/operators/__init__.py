"""Domain-agnostic DataFrame operations: joins, merges, ranking and graph algorithms."""
