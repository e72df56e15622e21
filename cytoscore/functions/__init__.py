"""Column expressions that use only Spark built-ins and run in generated code."""
