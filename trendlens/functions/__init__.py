"""Column expressions for timestamps, tokenization, scoring, JSON parsing and display formatting."""
