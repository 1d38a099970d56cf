"""Column expressions: field splitting, strict parsing, tokenising, row keys, UTC dates."""
