"""Column expressions and Arrow-batched byte functions."""
