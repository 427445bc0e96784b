"""Domain-agnostic DataFrame operators: deduplication, merges, SCD history, keys and lookups."""
