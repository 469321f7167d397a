"""Column functions. All use built-in Spark expressions and ignore the session time zone."""
