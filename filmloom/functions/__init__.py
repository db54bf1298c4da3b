"""Column expressions for JSON values, type conversions and free text."""
