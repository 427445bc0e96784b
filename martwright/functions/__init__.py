"""Column expressions for parsing, normalising, hashing, dates and money."""
