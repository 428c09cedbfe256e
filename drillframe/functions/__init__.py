"""Column expressions using Spark built-ins; invalid input returns null instead of raising."""
