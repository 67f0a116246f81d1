"""Column expressions built from column names or SQL fragments and evaluated in the JVM."""
