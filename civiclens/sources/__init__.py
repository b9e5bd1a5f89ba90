"""sources of civiclens."""
