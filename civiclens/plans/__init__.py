"""plans of civiclens."""
