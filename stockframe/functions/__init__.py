"""Column expressions for catalog fields, using only built-in Spark functions (no UDFs)."""
