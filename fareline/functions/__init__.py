"""Column expressions: keys, calendar parts, hashes, checked casts and the normal quantile."""
