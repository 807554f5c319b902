"""Column expressions: line formats, the damped update and small helpers."""
