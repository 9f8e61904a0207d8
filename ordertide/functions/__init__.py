"""Column expressions for time, money and text."""
