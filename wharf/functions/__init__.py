"""Column expressions used by the operators; every function returns a JVM-side ``Column``."""
