"""Column expressions for timestamps, numbers and strings, all evaluated in the JVM."""
