"""Column expressions for dates, labels, string parsing and exact ratios."""
