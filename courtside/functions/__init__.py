"""Column expressions: pure ``Column -> Column`` helpers that stay inside
Spark's generated code (no Python evaluation)."""
