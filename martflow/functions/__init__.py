"""Column expressions for text, money, time and JSON. All of them run in the JVM."""
