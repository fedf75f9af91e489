"""Column expressions: wiki markup parsing and distributed ordering."""
