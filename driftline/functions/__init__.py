"""Column expressions and a few array helpers that run on executors."""
