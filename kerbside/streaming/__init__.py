"""Structured Streaming queries that update tables incrementally as input files arrive."""
