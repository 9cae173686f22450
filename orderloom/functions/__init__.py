"""Column expressions for cleaning feed text and formatting report values, using only Spark built-ins."""
