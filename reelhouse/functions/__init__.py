"""Column expressions: numbers, pipe tokens, release keys, ids, JSON product fields, names."""
