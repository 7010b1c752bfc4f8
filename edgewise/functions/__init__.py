"""Column expressions for text, time, JSON and graph elements."""
