"""Column expressions that run in the JVM, tolerate malformed text and support streaming."""
