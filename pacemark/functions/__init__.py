"""Column expressions: time arithmetic, award labels and JSON payloads."""
