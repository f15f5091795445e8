"""Column expressions for parsing raw strings, using only built-in Spark functions (no UDFs)."""
