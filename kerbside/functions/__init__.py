"""Column expressions for parsing, vehicle classes, labels, flags and deterministic sampling."""
