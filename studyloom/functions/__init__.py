"""Column expressions shared by the operators: text, JSON and HTML helpers."""
