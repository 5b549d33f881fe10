"""Column expressions for cleaning and parsing text. All use built-in Spark functions, so they run in the JVM."""
