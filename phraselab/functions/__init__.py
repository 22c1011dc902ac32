"""Column expressions: tokens, canonical keys, classes, stop words and the scores."""
