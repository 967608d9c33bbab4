"""Column expressions for parsing and deriving values. All of them run inside the JVM."""
