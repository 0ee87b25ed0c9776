"""Customer lifetime value and related revenue reports."""
