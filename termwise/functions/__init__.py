"""Column expressions for codes, terms and scores."""
