"""Column expressions. All are composed from built-in Spark functions and run in the JVM."""
