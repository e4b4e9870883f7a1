"""Column expressions for parsing strings, hashing keys and computing sales measures."""
