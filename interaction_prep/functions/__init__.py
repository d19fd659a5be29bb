"""Column expressions built from Spark's native functions, usable inside any select."""
