"""Column expressions shared by all jobs. Everything here is evaluated by Spark's built-in functions."""
