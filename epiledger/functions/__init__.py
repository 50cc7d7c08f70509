"""Column-expression helpers; all evaluate inside the JVM (no Python UDFs)."""
