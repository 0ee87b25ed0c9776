"""Data quality profiling for the raw tables. Checks return findings instead of raising on invalid rows."""
