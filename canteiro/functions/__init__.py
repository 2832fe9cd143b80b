"""Column expressions that clean and cast individual values. None of them raises on invalid input."""
