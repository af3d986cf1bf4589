"""Column-level helpers: payload decoding, event predicates and time buckets."""
