"""Column expressions: cleaning, labels, transforms and parsing."""
