"""Column expressions. All are built from native Spark functions and are safe in ANSI mode."""
