"""Column expressions: strict parsing, UTC buckets and exact sums."""
