"""DataFrame operators that take column names as arguments and are robust to data skew."""
