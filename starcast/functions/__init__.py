"""Column expressions for text and JSON parsing, business attributes and error metrics."""
