"""Column expressions for timestamps, exact decimal arithmetic and JSON values."""
