"""Column expressions: lenient casts, JSON checks, hashes and identifier rules."""
