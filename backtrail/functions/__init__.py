"""Column expressions: time arithmetic, weights, series and the text line format."""
