"""Column expressions, and the array helpers that run inside Spark tasks."""
