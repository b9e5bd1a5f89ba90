"""streaming of civiclens."""
