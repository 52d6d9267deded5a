"""Column expression helpers: each takes columns and returns a column, with no I/O or shuffle."""
