"""Column expressions shared by the models, using only built-in Spark functions (no UDFs)."""
