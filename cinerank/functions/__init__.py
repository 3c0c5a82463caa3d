"""Column-level helpers: text parsing, calendar columns, pipe labels, seeded hashes, bins."""
