"""Column expressions shared by the jobs; every one is a built-in Spark expression."""
