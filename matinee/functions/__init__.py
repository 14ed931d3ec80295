"""Column expressions for text, numbers and vectors. All of them run in the JVM."""
