"""Column functions: time conversions, string splitting and registration
of user-defined functions for SQL."""
