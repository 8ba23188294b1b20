"""Column expressions. All are made of built-in functions, so no row ever leaves the JVM."""
