"""Column expressions for value-level rules, using only built-in Spark functions."""
