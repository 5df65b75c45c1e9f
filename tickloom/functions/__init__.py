"""Column expressions for timestamps, numbers and JSON, plus array helpers that run on executors."""
