"""Column functions based on Spark built-ins. Each takes column names and returns a `Column`."""
