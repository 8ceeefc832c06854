"""Column expressions: grid geometry, time keys and value masking."""
