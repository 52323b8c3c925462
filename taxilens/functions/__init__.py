"""Column expressions and named range rules."""
