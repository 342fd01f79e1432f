"""Column expressions for numbers, epoch times and JSON that never raise on malformed input."""
