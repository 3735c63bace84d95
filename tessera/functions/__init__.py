"""Column expressions: id hashing, completeness, CSV text parsing."""
