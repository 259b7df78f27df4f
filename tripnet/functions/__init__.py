"""Column expressions: station id parsing, labels, scores and report text."""
