"""Column-level helpers: casts, CSV parsing, exact arithmetic, dates and PII masking."""
