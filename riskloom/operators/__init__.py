"""Domain-agnostic DataFrame operators: joins, ordered scans and graph algorithms."""
