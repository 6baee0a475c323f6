"""Column expressions: splitting, tokenizing, cleaning and strict parsing."""
