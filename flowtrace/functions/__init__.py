"""Column expressions for parsing and normalising raw values. All of them run in the JVM."""
