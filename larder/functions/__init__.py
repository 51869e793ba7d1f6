"""Column expressions for the value formats of the feeds. All of them run inside the JVM."""
