"""Column expressions: text conversions, scores and the customer split."""
