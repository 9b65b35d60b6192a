"""Column expressions for JSON values, names, keys, timestamps and URLs. All of them run in the JVM."""
