"""Column expressions: distances, fingerprints and strict parsing."""
