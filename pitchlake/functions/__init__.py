"""Column expressions for JSON, HTML, URLs, paths and timestamps. All run inside the JVM."""
