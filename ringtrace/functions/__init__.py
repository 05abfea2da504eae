"""Column expressions for ids, text and time. All of them run inside the JVM."""
