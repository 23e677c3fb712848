"""Column expressions for timestamps, text, JSON, measures and geometry."""
