"""Column expressions for privileges, names and timestamps."""
