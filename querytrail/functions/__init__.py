"""Column expressions for timestamps, strings, SQL statements and wire formats."""
