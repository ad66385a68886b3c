"""Column expressions. All but the probability distributions run inside the JVM."""
