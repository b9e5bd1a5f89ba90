"""functions of civiclens."""
