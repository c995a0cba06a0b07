"""Column expressions: weather sentinels and dates, text tokens and pairs, route cities and normalised routes."""
