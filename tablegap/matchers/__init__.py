"""One-to-one matchers for any edge table with the columns `id_a`, `id_b` and `distance`."""
