"""Column expressions composed from Spark built-in functions to benefit from code generation."""
