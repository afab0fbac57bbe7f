"""Column expressions. They take column names and are evaluated inside the JVM."""
