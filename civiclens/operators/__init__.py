"""operators of civiclens."""
