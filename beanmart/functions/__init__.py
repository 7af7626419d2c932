"""Column expressions, all of which run in the JVM."""
