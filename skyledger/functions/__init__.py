"""Column expressions for dates, geography, text and error metrics."""
