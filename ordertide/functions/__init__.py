"""Column-expression helpers shared by the operators; all run inside the JVM."""
