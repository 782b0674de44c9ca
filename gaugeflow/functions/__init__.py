"""Column expressions: time parsing, water-year calendar and null-aware aggregates."""
