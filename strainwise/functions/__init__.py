"""Column expressions for sequence text, edit distance and percent scores."""
