"""Column expressions and the small per-page markup helper."""
