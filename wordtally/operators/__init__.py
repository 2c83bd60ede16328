"""DataFrame -> DataFrame transforms; every one is built from Spark's built-in expressions."""
